-- uses: last_deliveries
select run_date, (run_date - 7) || ' 00:00:00' as window_from,
    (run_date - 1) || ' 00:00:00' as window_to,
    count(*) filter (not sunday) as fetched, (count(*) filter (not sunday) + 49) // 50 as pages,
    count(*) filter (sunday) as missed,
    coalesce(sum(sum) filter (sunday), 0)::decimal(18, 2) as missed_sum
from (
    select sum, date_trunc('week', order_ts)::date + 7 as run_date, isodow(order_ts) = 7 as sunday
    from last_deliveries
    where order_ts is not null
)
group by run_date

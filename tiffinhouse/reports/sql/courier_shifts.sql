-- uses: last_deliveries
select courier_id as courier_key, min(order_ts) as shift_start, max(delivery_ts) as shift_end,
    count(*) as deliveries, coalesce(sum(tip_sum), 0)::decimal(18, 2) as tips
from (
    select *, count(*) filter (order_ts > busy_until + interval 60 minutes)
        over (partition by courier_id order by order_ts) as shift
    from (
        select *, max(delivery_ts) over (
            partition by courier_id order by order_ts, delivery_id
            rows between unbounded preceding and 1 preceding
        ) as busy_until
        from last_deliveries
        where courier_id is not null and delivery_ts >= order_ts
    )
)
group by courier_id, shift

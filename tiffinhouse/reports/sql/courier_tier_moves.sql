-- uses: courier_months
select m.month_start, coalesce(p.tier, 0) as previous_tier, m.tier, count(*) as couriers,
    sum(m.orders_count)::bigint as deliveries
from courier_months m
left join courier_months p
    on p.courier_key = m.courier_key and p.month_start + interval 1 month = m.month_start
group by all

-- uses: last_orders, last_deliveries
select order_key,
    case
        when order_value is null then 'unknown_order'
        when n > 0 and final_status is distinct from 'CLOSED' then 'not_closed'
        when n is null and final_status = 'CLOSED' then 'not_delivered'
        when n > 1 then 'several_deliveries'
        when n = 1 and delivered_sum is distinct from order_value then 'sum_differs'
    end as finding,
    order_value, coalesce(n, 0) as deliveries, delivered_sum
from last_orders
full join (
    select order_id as order_key, count(*) as n, sum(sum)::decimal(18, 2) as delivered_sum
    from last_deliveries
    where order_id is not null
    group by all
) using (order_key)
where finding is not null

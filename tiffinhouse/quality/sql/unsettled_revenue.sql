-- uses: last_orders, dm_orders, fct_product_sales
select order_key, restaurant_key, order_value, coalesce(sold, 0)::decimal(18, 2) as settled_value,
    (order_value - settled_value)::decimal(18, 2) as difference,
    case
        when update_ts is null or update_ts <= '2022-01-01' then 'not_staged'
        when order_key not in (select order_key from dm_orders) then 'not_in_model'
        when sold is null then 'no_facts'
        else 'lines_lost'
    end as reason
from last_orders
left join (select order_key, sum(total_sum) as sold from fct_product_sales group by all)
    using (order_key)
where final_status = 'CLOSED' and order_value <> coalesce(sold, 0)

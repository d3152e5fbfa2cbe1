-- uses: dm_orders, dm_restaurants, dm_users, dm_couriers, fct_product_sales, fct_deliveries
select order_key, order_ts, order_status, restaurant_name, user_login,
    coalesce(line_count, 0) as line_count,
    coalesce(total_sum, 0)::decimal(18, 2) as total_sum,
    coalesce(bonus_payment, 0)::decimal(18, 2) as bonus_payment,
    coalesce(bonus_grant, 0)::decimal(18, 2) as bonus_grant,
    coalesce(deliveries, 0) as deliveries, coalesce(tip_sum, 0)::decimal(18, 2) as tip_sum,
    courier_name, rate
from dm_orders
join dm_restaurants on restaurant_id = restaurant_key
join dm_users on user_id = user_key
left join (
    select order_key, count(*) as line_count, sum(total_sum) as total_sum,
        sum(bonus_payment) as bonus_payment, sum(bonus_grant) as bonus_grant
    from fct_product_sales
    group by order_key
) using (order_key)
left join (
    select order_key, count(*) as deliveries, sum(tip_sum) as tip_sum,
        last(courier_name order by delivery_key) as courier_name,
        last(rate order by delivery_key) as rate
    from fct_deliveries join dm_couriers on courier_id = courier_key
    group by order_key
) using (order_key)

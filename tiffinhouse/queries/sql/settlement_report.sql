-- uses: fct_product_sales, dm_orders, dm_restaurants
select restaurant_key, restaurant_name, order_ts::date as settlement_date,
    count(distinct order_key) as orders_count,
    sum(total_sum)::decimal(14, 2) as orders_total_sum,
    sum(bonus_payment)::decimal(14, 2) as orders_bonus_payment_sum,
    sum(bonus_grant)::decimal(14, 2) as orders_bonus_granted_sum,
    round(0.25 * sum(total_sum), 2)::decimal(14, 2) as order_processing_fee,
    round(sum(0.75 * total_sum - bonus_payment), 2)::decimal(14, 2) as restaurant_reward_sum
from fct_product_sales
join dm_orders using (order_key)
join dm_restaurants on restaurant_id = restaurant_key
where order_status = 'CLOSED'
group by all

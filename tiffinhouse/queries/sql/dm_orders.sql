-- uses: last_orders, dm_restaurants, dm_users
select order_key, final_status as order_status, restaurant_key, user_key,
    date_trunc('second', date) as order_ts
from last_orders
where update_ts > '2022-01-01' and date is not null and final_status is not null
    and restaurant_key in (select restaurant_id from dm_restaurants)
    and user_key in (select user_id from dm_users)

-- uses: dm_orders, last_orders_at_close, dm_restaurants_at_close, dm_users_at_close
select o.order_key, restaurant_id is null as missing_restaurant, user_id is null as missing_user,
    n.order_key is not null as resolved, n.order_status
from last_orders_at_close o
left join dm_restaurants_at_close on restaurant_id = o.restaurant_key
left join dm_users_at_close on user_id = o.user_key
left join dm_orders n on n.order_key = o.order_key
where o.update_ts > '2022-01-01' and o.date is not null and o.final_status is not null
    and (restaurant_id is null or user_id is null)

-- uses: last_orders, last_deliveries, dm_restaurants, dm_users, dm_orders, dm_couriers
-- uses: dm_timestamps
select *
from (
    select unnest(['order_restaurant', 'order_user']), order_key, unnest([restaurant_key, user_key])
    from last_orders where update_ts > '2022-01-01'
    union all
    select unnest(['delivery_order', 'delivery_courier', 'delivery_time']), delivery_id,
        unnest([order_id, courier_id, strftime(order_ts, '%Y-%m-%d %H:%M:%S')])
    from last_deliveries where order_ts is not null
) links(relation, child_key, parent_key)
anti join (
    select 'order_restaurant', restaurant_id from dm_restaurants
    union all select 'order_user', user_id from dm_users
    union all select 'delivery_order', order_key from dm_orders
    union all select 'delivery_courier', courier_id from dm_couriers
    union all select 'delivery_time', ts::varchar from dm_timestamps
) parents(relation, parent_key) using (relation, parent_key)

-- Every element of the current orders' item lists.
-- uses: last_orders
select * exclude (item), item.id as product_key, item.name, item.price, item.quantity
from (
    select order_key, date, final_status, restaurant_key, update_ts,
        unnest(order_items) as item, generate_subscripts(order_items, 1) - 1 as position
    from last_orders
)

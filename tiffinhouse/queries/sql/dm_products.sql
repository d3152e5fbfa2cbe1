-- uses: last_items, dm_restaurants
select product_key as product_id, name as product_name, price as product_price, restaurant_key,
    min(update_ts) over (partition by product_key, name, price, restaurant_key) as active_from,
    timestamp '2099-12-31' as active_to
from last_items
where update_ts > '2022-01-01' and product_key is not null and name is not null
    and price is not null and restaurant_key in (select restaurant_id from dm_restaurants)
qualify row_number() over (
    partition by product_key order by update_ts desc, price desc, name desc, restaurant_key desc
) = 1

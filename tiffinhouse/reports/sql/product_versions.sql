-- uses: last_items
select product_key,
    row_number() over (
        partition by product_key order by min(update_ts), price, name, restaurant_key
    )::int as version_no,
    name as product_name, price as product_price, restaurant_key, min(update_ts) as first_seen,
    max(update_ts) as last_seen, count(distinct order_key) as orders_count
from last_items
where update_ts is not null and restaurant_key is not null and product_key is not null
    and name is not null and price is not null
group by product_key, name, price, restaurant_key

-- uses: stg_users, stg_restaurants, stg_orders, dm_users, dm_restaurants, dm_timestamps
-- uses: dm_products, dm_orders, fct_product_sales
select table_name, stored_rows, staged - stored_rows as held_back,
    control_sum::decimal(18, 2) as control_sum
from (
    select 'dm_users', count(*), (select count(*) from stg_users), null from dm_users
    union all
    select 'dm_restaurants', count(*), (select count(*) from stg_restaurants), null
    from dm_restaurants
    union all
    select 'dm_timestamps', count(*), (select count(*) from stg_orders), null from dm_timestamps
    union all
    select 'dm_orders', count(*), (select count(*) from stg_orders), null from dm_orders
    union all
    select 'dm_products', count(*), null, coalesce(sum(product_price), 0) from dm_products
    union all
    select 'fct_product_sales', count(*), null, coalesce(sum(total_sum), 0) from fct_product_sales
) loads(table_name, stored_rows, staged, control_sum)

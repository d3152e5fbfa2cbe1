-- The key of every row of every published table.
-- uses: stg_bonus_ranks, stg_bonus_users, stg_bonus_events, stg_restaurants, stg_users, stg_orders
-- uses: stg_couriers, stg_deliveries, dm_users, dm_restaurants, dm_timestamps, dm_products
-- uses: dm_orders, fct_product_sales, dm_couriers, dm_deliveries, fct_deliveries, payables
select mart as table_name, [payee_key, period_start::varchar] as row_key from payables
union all select 'stg_bonus_ranks', [id::varchar] from stg_bonus_ranks
union all select 'stg_bonus_users', [id::varchar] from stg_bonus_users
union all select 'stg_bonus_events', [id::varchar] from stg_bonus_events
union all select 'stg_restaurants', [object_id] from stg_restaurants
union all select 'stg_users', [object_id] from stg_users
union all select 'stg_orders', [object_id] from stg_orders
union all select 'stg_couriers', [object_id] from stg_couriers
union all select 'stg_deliveries', [object_id] from stg_deliveries
union all select 'dm_users', [user_id] from dm_users
union all select 'dm_restaurants', [restaurant_id] from dm_restaurants
union all select 'dm_timestamps', [order_key] from dm_timestamps
union all select 'dm_products', [product_id] from dm_products
union all select 'dm_orders', [order_key] from dm_orders
union all select 'fct_product_sales', [order_key, product_key] from fct_product_sales
union all select 'dm_couriers', [courier_id] from dm_couriers
union all select 'dm_deliveries', [delivery_id] from dm_deliveries
union all select 'fct_deliveries', [delivery_key] from fct_deliveries

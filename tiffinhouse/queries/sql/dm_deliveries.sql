-- uses: last_deliveries, dm_couriers, dm_orders, dm_timestamps
select delivery_id, address, order_id as order_key, courier_id as courier_key,
    date_trunc('second', order_ts) as order_ts
from last_deliveries d
where address is not null
    and d.courier_id in (select courier_id from dm_couriers)
    and d.order_id in (select order_key from dm_orders)
    and date_trunc('second', d.order_ts) in (select ts from dm_timestamps)

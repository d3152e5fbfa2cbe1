-- uses: last_deliveries, dm_deliveries
select delivery_id as delivery_key, order_key, courier_key, d.order_ts, rate, sum, tip_sum
from dm_deliveries d join last_deliveries using (delivery_id)
where rate is not null and sum is not null and tip_sum is not null

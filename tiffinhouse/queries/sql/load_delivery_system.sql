-- uses: api_objects, typed_deliveries, last_deliveries, stg_couriers, stg_deliveries
select 'stg_couriers' as table_name, count(*) as records_read,
    count(*) - count(doc->>'_id') as keyless_records,
    count(doc->>'_id') - count(distinct doc->>'_id') as superseded_records,
    0::bigint as undated_records,
    (select count(*) from stg_couriers) as stored_rows
from api_objects where source_table = 'courier_records'
union all
select 'stg_deliveries', count(*), count(*) - count(delivery_id),
    count(delivery_id) - count(distinct delivery_id),
    (select count(*) from last_deliveries where order_ts is null),
    (select count(*) from stg_deliveries)
from typed_deliveries

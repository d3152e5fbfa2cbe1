-- Each distinct delivery record with its readable fields.
-- uses: api_objects
select read_seq, read_at, doc,
    doc->>'delivery_id' as delivery_id,
    doc->>'order_id' as order_id,
    doc->>'courier_id' as courier_id,
    doc->>'address' as address,
    try_cast(regexp_extract(doc->>'order_ts', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$')
        as timestamp) as order_ts,
    try_cast(regexp_extract(doc->>'delivery_ts', '^\d{4}-\d\d-\d\d \d\d:\d\d:\d\d(\.\d{1,6})?$')
        as timestamp) as delivery_ts,
    try_cast(regexp_extract(doc->>'rate', '^-?\d+$') as int) as rate,
    try_cast(regexp_extract(doc->>'sum', '^-?\d+(\.\d+)?$') as decimal(14, 2)) as sum,
    try_cast(regexp_extract(doc->>'tip_sum', '^-?\d+(\.\d+)?$') as decimal(14, 2)) as tip_sum
from api_objects
where source_table = 'delivery_records'

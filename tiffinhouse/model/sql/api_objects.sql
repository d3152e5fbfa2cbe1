-- Each distinct API record, with `doc` null unless the payload is a JSON object.
select source_table, read_seq, read_at,
    if(regexp_matches(payload, '^\s*\{'), try_cast(payload as json), null) as doc
from (
    select 'courier_records' as source_table, * from courier_records
    union
    select 'delivery_records', * from delivery_records
)

-- The last record of every courier.
-- uses: api_objects
select doc->>'_id' as courier_id, doc->>'name' as courier_name, read_seq
from api_objects
where source_table = 'courier_records' and courier_id is not null
qualify row_number() over (partition by courier_id order by read_seq desc) = 1

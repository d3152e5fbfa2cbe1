-- uses: api_objects
select source_table, field,
    case
        when kind = 'VARCHAR' then 'string'
        when kind in ('BIGINT', 'UBIGINT', 'DOUBLE') then 'number'
        else lower(kind)
    end as json_type,
    count(*) as records, min(read_at) as first_read_at, max(read_at) as last_read_at
from (
    select *, json_type(doc, '/' || field) as kind
    from (select *, unnest(json_keys(doc)) as field from api_objects)
)
group by all

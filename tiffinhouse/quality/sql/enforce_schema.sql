-- uses: typed_deliveries
select read_seq, 'payload' as field, 'malformed' as problem, null::varchar as delivery_key,
    null::varchar as raw_value
from typed_deliveries
where doc is null
union all
select read_seq, field, if((doc->>field) is null, 'missing', 'unreadable'), delivery_id, doc->>field
from (
    select *,
        unnest(['delivery_id', 'order_id', 'courier_id', 'address', 'order_ts', 'rate', 'sum',
            'tip_sum']) as field,
        unnest([delivery_id is null, order_id is null, courier_id is null, address is null,
            order_ts is null, rate is null, sum is null, tip_sum is null]) as fails
    from typed_deliveries
    where doc is not null
)
where fails

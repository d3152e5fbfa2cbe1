-- Each payment entry of the dated bonus transactions.
-- uses: typed_events
select event_id, event_ts, account_id, order_key, position, entry->>'product_id' as product_key,
    try_cast(regexp_extract(entry->>'product_cost', '^-?\d+(\.\d+)?$') as decimal(14, 2))
        as product_cost,
    try_cast(regexp_extract(entry->>'bonus_payment', '^-?\d+(\.\d+)?$') as decimal(14, 2))
        as bonus_payment,
    try_cast(regexp_extract(entry->>'bonus_grant', '^-?\d+(\.\d+)?$') as decimal(14, 2))
        as bonus_grant
from (
    select *, unnest(entries) as entry, generate_subscripts(entries, 1) as position
    from (select *, json_extract(doc, '$.product_payments[*]') as entries from typed_events)
    where event_type = 'bonus_transaction' and event_ts is not null
)

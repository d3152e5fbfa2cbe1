-- Each outbox event with the readable fields of its payload.
select id as event_id, event_ts, event_type, doc,
    try_cast(regexp_extract(doc->>'user_id', '^-?\d+$') as bigint) as account_id,
    doc->>'order_id' as order_key,
    try_cast(regexp_extract(doc->>'rank_id', '^-?\d+$') as bigint) as rank_id,
    try_cast(regexp_extract(doc->>'balance', '^-?\d+(\.\d+)?$') as decimal(14, 2)) as balance
from (select *, try_cast(event_value as json) as doc from bonus_outbox)

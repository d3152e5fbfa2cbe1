select *, max(id) over () as next_cursor
from (
    select id, event_ts, event_type, event_value
    from bonus_outbox
    where id > coalesce((
        select try_cast(regexp_extract(workflow_settings->>'last_loaded_id', '^-?\d+$') as bigint)
        from load_cursors where workflow_key = 'bonus_outbox' and json_valid(workflow_settings)
    ), -1)
    order by id
    limit 100000
)

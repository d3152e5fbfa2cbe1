select *, max(update_ts) over () as next_cursor
from (
    select *
    from (select distinct read_seq, _id as object_id, final_status, update_ts from order_docs)
    where update_ts > coalesce((
        select try_cast(workflow_settings->>'last_loaded_ts' as timestamp)
        from load_cursors where workflow_key = 'order_docs' and json_valid(workflow_settings)
    ), timestamp '2022-01-01')
    qualify rank() over (order by update_ts) <= 10000
)

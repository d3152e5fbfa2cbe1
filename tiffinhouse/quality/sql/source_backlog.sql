with saved as (
    select source_table,
        coalesce(try_cast(settings->>'last_loaded_id' as bigint), -1) as last_id,
        coalesce(try_cast(settings->>'last_loaded_ts' as timestamp), '2022-01-01') as last_ts
    from unnest(['bonus_ranks', 'bonus_users', 'bonus_outbox', 'restaurant_docs', 'user_docs',
        'order_docs']) sources(source_table)
    left join (select *, try_cast(workflow_settings as json) as settings from load_cursors)
        on workflow_key = source_table
)
select source_table, last_id::varchar as saved_cursor,
    greatest(max(id), last_id)::varchar as high_water_mark, count(id) as pending_rows
from saved
left join (
    select 'bonus_ranks' as origin, id from bonus_ranks
    union all select 'bonus_users', id from bonus_users
    union all select 'bonus_outbox', id from bonus_outbox
) on origin = source_table and id > last_id
where source_table like 'bonus%'
group by source_table, last_id
union all
select source_table, last_ts::varchar, greatest(max(update_ts), last_ts)::varchar,
    count(distinct read_seq)
from saved
left join (
    select 'restaurant_docs' as origin, read_seq, update_ts from restaurant_docs
    union all select 'user_docs', read_seq, update_ts from user_docs
    union all select 'order_docs', read_seq, update_ts from order_docs
) on origin = source_table and update_ts > last_ts
where source_table like '%docs'
group by source_table, last_ts

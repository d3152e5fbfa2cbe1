-- uses: stg_bonus_ranks, stg_bonus_users, stg_bonus_events
select table_name, stored_rows, rows_read - stored_rows as refused_rows,
    coalesce(last_id, -1) as last_loaded_id
from (
    select 'stg_bonus_ranks', (select count(*) from stg_bonus_ranks), count(*), max(id)
    from bonus_ranks where id > -1
    union all
    select 'stg_bonus_users', (select count(*) from stg_bonus_users), count(*), max(id)
    from bonus_users where id > -1
    union all
    select 'stg_bonus_events', (select count(*) from stg_bonus_events), count(*), max(id)
    from bonus_outbox where id > -1
) loads(table_name, stored_rows, rows_read, last_id)

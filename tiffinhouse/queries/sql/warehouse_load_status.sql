with ids as (
    select 'stg_bonus_events' as table_name, id, id < all (
        select min(id) from bonus_outbox where event_ts >= '2022-04-01' having count(*) > 0
    ) as in_first_run
    from bonus_outbox
    union all select 'stg_bonus_ranks', id, false from bonus_ranks
    union all select 'stg_bonus_users', id, false from bonus_users
    union all select unnest(['stg_bonus_events', 'stg_bonus_ranks', 'stg_bonus_users']), -1, true
), times as (
    select *, update_ts < '2022-04-01' as in_first_run from (
        select 'stg_restaurants' as table_name, read_seq, update_ts from restaurant_docs
        union select 'stg_users', read_seq, update_ts from user_docs
        union select 'stg_orders', read_seq, update_ts from order_docs
        union
        select unnest(['stg_restaurants', 'stg_users', 'stg_orders']), null, timestamp '2022-01-01'
    )
), runs as (
    select *,
        max(id) filter (in_first_run or run_no = 2) over own as last_loaded_id,
        max(update_ts) filter (in_first_run or run_no = 2) over own as last_loaded_ts
    from (select *, unnest([1, 2]) as run_no from (from ids union all by name from times))
    window own as (partition by run_no, table_name)
)
select run_no, table_name, last_loaded_id, last_loaded_ts,
    count(*) filter (id > last_loaded_id or update_ts > last_loaded_ts) as pending_rows
from runs group by all

select table_name, count(distinct read_seq) as documents_read, count(distinct _id) as stored_rows,
    coalesce(max(update_ts), timestamp '2022-01-01') as last_loaded_ts
from (values ('stg_restaurants'), ('stg_users'), ('stg_orders')) loads(table_name)
left join (
    select 'stg_restaurants' as target, read_seq, _id, update_ts from restaurant_docs
    union all
    select 'stg_users', read_seq, _id, update_ts from user_docs
    union all
    select 'stg_orders', read_seq, _id, update_ts from order_docs
) on target = table_name and update_ts > '2022-01-01'
group by table_name

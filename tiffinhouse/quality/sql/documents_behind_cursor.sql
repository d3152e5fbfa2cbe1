select source_table, _id as object_id, update_ts, read_at as first_read_at, cursor_ts
from (
    select *,
        greatest(timestamp '2022-01-01', max(update_ts) over (
            partition by source_table order by read_at
            range between unbounded preceding and interval 1 microsecond preceding
        )) as cursor_ts,
        row_number() over (partition by source_table, _id order by update_ts desc, read_at) as place
    from (
        select 'order_docs' as source_table, _id, update_ts, read_at from order_docs
        union all select 'restaurant_docs', _id, update_ts, read_at from restaurant_docs
        union all select 'user_docs', _id, update_ts, read_at from user_docs
    )
    where update_ts is not null
)
where place = 1 and update_ts <= cursor_ts

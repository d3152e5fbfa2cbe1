-- uses: typed_deliveries
select source_table, greatest(read_at::date - changed_at::date, 0)::int as lag_days,
    count(*) as changes,
    sum(count(*)) over (source order by lag_days) / sum(count(*)) over source as share_arrived
from (
    select 'order_docs', update_ts, min(read_at) from order_docs group by _id, update_ts
    union all
    select 'restaurant_docs', update_ts, min(read_at) from restaurant_docs group by _id, update_ts
    union all
    select 'user_docs', update_ts, min(read_at) from user_docs group by _id, update_ts
    union all
    select 'delivery_records', order_ts, min(read_at) from typed_deliveries
    where delivery_id is not null
    group by delivery_id, order_ts, rate, sum, tip_sum
) first_reads(source_table, changed_at, read_at)
where changed_at is not null
group by source_table, lag_days
window source as (partition by source_table)

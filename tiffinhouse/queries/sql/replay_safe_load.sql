-- uses: last_orders
select order_key as object_id, update_ts, read_seq, final_status,
    order_key in (
        select _id from order_docs where update_ts > '2022-01-01' and update_ts < '2022-04-01'
    ) as in_first_run,
    max(update_ts) over () as last_loaded_ts
from last_orders
where update_ts > '2022-01-01'

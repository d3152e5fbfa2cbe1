-- uses: last_orders
select order_key as object_id, update_ts, read_seq from last_orders where update_ts > '2022-01-01'

-- uses: last_deliveries
select delivery_id as object_id, read_seq from last_deliveries where order_ts is not null

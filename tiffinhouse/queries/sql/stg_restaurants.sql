-- uses: last_restaurants
select _id as object_id, update_ts, read_seq from last_restaurants where update_ts > '2022-01-01'

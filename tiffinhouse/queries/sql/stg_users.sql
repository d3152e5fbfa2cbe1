-- uses: last_users
select _id as object_id, update_ts, read_seq from last_users where update_ts > '2022-01-01'

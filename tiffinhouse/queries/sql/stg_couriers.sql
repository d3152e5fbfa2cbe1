-- uses: last_couriers
select courier_id as object_id, read_seq from last_couriers

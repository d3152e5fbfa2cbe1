-- uses: last_couriers
select courier_id, courier_name from last_couriers where courier_name is not null

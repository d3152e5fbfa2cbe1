-- uses: last_restaurants
select _id as restaurant_id, name as restaurant_name,
    date_trunc('second', update_ts) as active_from, timestamp '2099-12-31' as active_to
from last_restaurants
where update_ts > '2022-01-01' and name is not null

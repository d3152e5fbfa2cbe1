select restaurant_key, active_from,
    lead(active_from, 1, timestamp '2099-12-31') over by_time as active_to, restaurant_name,
    lead(active_from) over by_time is null as is_current
from (
    select _id as restaurant_key, update_ts as active_from, name as restaurant_name
    from (
        select * from restaurant_docs
        where update_ts is not null and name is not null
        qualify row_number() over (partition by _id, update_ts order by read_seq desc) = 1
    )
    qualify name is distinct from lag(name) over (partition by _id order by update_ts)
)
window by_time as (partition by restaurant_key order by active_from)

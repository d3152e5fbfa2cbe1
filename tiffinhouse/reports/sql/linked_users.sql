-- uses: last_orders, last_deliveries
with recursive ties as (
    select distinct user_key, trim(address, ' ') as address
    from last_deliveries join last_orders on order_key = order_id
    where user_key is not null and trim(address, ' ') <> ''
),
reach(user_key, group_key) as (
    select user_key, user_key from ties
    union
    select b.user_key, r.group_key
    from reach r join ties a using (user_key) join ties b on b.address = a.address
    where r.group_key < b.user_key
)
select user_key, addresses, group_key, count(*) over (partition by group_key) as group_size
from (select user_key, count(*) as addresses from ties group by all)
join (select user_key, min(group_key) as group_key from reach group by all) using (user_key)

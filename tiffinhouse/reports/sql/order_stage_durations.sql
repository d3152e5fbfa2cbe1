-- uses: last_orders
select restaurant_key, from_status, to_status, count(*) as transitions,
    median(seconds)::double as median_seconds, max(seconds) as max_seconds
from (
    select restaurant_key, entry.status as from_status,
        lead(entry.status) over history as to_status,
        (epoch_us(lead(entry.dttm) over history) - epoch_us(entry.dttm)) // 1000000 as seconds
    from (
        select order_key, restaurant_key, unnest(statuses) as entry,
            generate_subscripts(statuses, 1) as position
        from last_orders
    )
    where restaurant_key is not null and entry.status is not null and entry.dttm is not null
    window history as (partition by order_key order by entry.dttm, position)
)
where to_status is not null
group by all

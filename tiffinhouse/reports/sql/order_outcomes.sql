-- uses: last_orders
select restaurant_key, date_trunc('month', date)::date as month_start,
    count(*) filter (final_status = 'CLOSED') as closed_orders,
    count(*) filter (cancelled) as cancelled_orders,
    count(*) - closed_orders - cancelled_orders as other_orders,
    count(*) filter (cancelled and was_closed) as cancelled_after_close,
    coalesce(sum(order_value) filter (cancelled), 0)::decimal(18, 2) as cancelled_value,
    cancelled_orders / count(*) as cancel_rate
from (
    select *, final_status = 'CANCELLED' as cancelled,
        len(list_filter(statuses, lambda s: s.status = 'CLOSED')) > 0 as was_closed
    from last_orders
)
where date is not null and restaurant_key is not null
group by 1, 2

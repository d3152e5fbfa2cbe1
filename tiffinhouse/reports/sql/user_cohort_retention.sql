-- uses: last_orders
select *, active_users / first(active_users) over (partition by cohort_month order by months_since)
    as retention
from (
    select cohort_month, datediff('month', cohort_month, date)::int as months_since,
        count(distinct user_key) as active_users, count(*) as orders_count,
        sum(order_value)::decimal(18, 2) as revenue
    from (
        select *, date_trunc('month', min(date) over (partition by user_key))::date as cohort_month
        from last_orders
        where final_status = 'CLOSED' and date is not null and user_key is not null
    )
    group by all
)

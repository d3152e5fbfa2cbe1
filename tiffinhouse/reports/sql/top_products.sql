-- uses: fct_product_sales, dm_orders
select restaurant_key, month_start,
    row_number() over (month order by revenue desc, product_key)::int as place,
    product_key, revenue, units, revenue / nullif(sum(revenue) over month, 0) as revenue_share
from (
    select restaurant_key, date_trunc('month', order_ts)::date as month_start, product_key,
        sum(total_sum)::decimal(18, 2) as revenue, sum(count)::bigint as units
    from fct_product_sales join dm_orders using (order_key)
    where order_status = 'CLOSED'
    group by all
)
window month as (partition by restaurant_key, month_start)
qualify place <= 3

-- uses: payables
select mart, date_trunc('month', period_start)::date as month_start, count(*) as stored_rows,
    count(distinct payee_key) as payees, sum(orders_count)::bigint as orders_count,
    sum(orders_total_sum)::decimal(18, 2) as orders_total_sum,
    sum(order_processing_fee)::decimal(18, 2) as order_processing_fee,
    sum(reward_sum)::decimal(18, 2) as reward_sum
from payables
group by all

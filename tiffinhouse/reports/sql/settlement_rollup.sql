-- uses: settlement_report
select level,
    if(level in ('restaurant_month', 'restaurant'), s.restaurant_key, null) as restaurant_key,
    if(level in ('restaurant_month', 'month'), date_trunc('month', settlement_date)::date, null)
        as month_start,
    count(distinct s.restaurant_key) as restaurants, sum(orders_count)::bigint as orders_count,
    sum(orders_total_sum)::decimal(18, 2) as orders_total_sum,
    sum(orders_bonus_payment_sum)::decimal(18, 2) as orders_bonus_payment_sum,
    sum(order_processing_fee)::decimal(18, 2) as order_processing_fee,
    sum(restaurant_reward_sum)::decimal(18, 2) as restaurant_reward_sum
from (
    select *, unnest(['restaurant_month', 'restaurant', 'month', 'total']) as level
    from settlement_report
) s
group by 1, 2, 3

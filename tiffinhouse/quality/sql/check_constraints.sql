-- uses: courier_months
select courier_key, settlement_year, settlement_month, rule, bad_value
from (
    select *,
        unnest(['settlement_year', 'rate_avg', 'orders_total_sum', 'order_processing_fee',
            'courier_order_sum', 'courier_tips_sum', 'courier_reward_sum']) as rule,
        unnest([settlement_year, rate_avg, orders_total_sum, order_processing_fee,
            courier_order_sum, courier_tips_sum, courier_reward_sum])::decimal(18, 2) as bad_value
    from courier_months
)
where case rule
    when 'settlement_year' then bad_value not between 2022 and 2499
    when 'rate_avg' then bad_value not between 1 and 5
    else bad_value <= 0
end

-- uses: payables, settlement_report, courier_months, delivery_pay
with trial_ledger as (
    select courier_key, month_start,
        round(0.20 * sum(sum), 2) as old_fee, round(sum(order_pay + 0.50 * tip_sum), 2) as old_reward
    from delivery_pay group by all
), trial as (
    select 'settlement_report' as mart, restaurant_key as payee_key, settlement_date as period_start,
        round(0.20 * orders_total_sum, 2) as old_fee,
        round(0.80 * orders_total_sum - orders_bonus_payment_sum, 2) as old_reward
    from settlement_report
    union all
    select 'courier_ledger', courier_key, month_start, old_fee, old_reward
    from trial_ledger join courier_months using (courier_key, month_start)
    where settlement_year between 2022 and 2499 and rate_avg between 1 and 5
        and least(orders_total_sum, old_fee, courier_order_sum, courier_tips_sum, old_reward) > 0
)
select mart, payee_key, period_start,
    old_fee::decimal(14, 2) as old_fee, order_processing_fee as new_fee,
    old_reward::decimal(14, 2) as old_reward, reward_sum as new_reward,
    (coalesce(reward_sum, 0) - coalesce(old_reward, 0))::decimal(18, 2) as adjustment
from trial full join payables using (mart, payee_key, period_start)

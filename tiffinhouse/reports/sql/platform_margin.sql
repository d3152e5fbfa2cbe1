-- uses: settlement_report, courier_months
select *, (fees + tips - courier_rewards)::decimal(18, 2) as margin
from (
    select month_start, sum(columns(* exclude (month_start)))::decimal(18, 2)
    from (
        select date_trunc('month', settlement_date)::date, orders_total_sum, order_processing_fee,
            restaurant_reward_sum, 0, 0
        from settlement_report
        union all
        select month_start, 0, 0, 0, courier_tips_sum, courier_reward_sum
        from courier_months where accepted
    ) entries(month_start, turnover, fees, restaurant_rewards, tips, courier_rewards)
    group by month_start
)

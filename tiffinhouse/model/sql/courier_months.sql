-- Every courier's month with its tier, and whether the ledger accepts it.
-- uses: fct_deliveries, dm_couriers, delivery_pay
select *,
    settlement_year between 2022 and 2499 and rate_avg between 1 and 5
        and least(orders_total_sum, order_processing_fee, courier_order_sum, courier_tips_sum,
            courier_reward_sum) > 0 as accepted
from (
    select courier_key, courier_name, month_start, tier,
        year(month_start)::int as settlement_year, month(month_start)::int as settlement_month,
        count(*) as orders_count,
        sum(sum)::decimal(14, 2) as orders_total_sum,
        (sign(sum(rate)) * ((20 * abs(sum(rate)) + count(*)) // (2 * count(*)))::bigint * 0.1)
            ::decimal(14, 1) as rate_avg,
        round(sum(sum) * 0.25, 2)::decimal(14, 2) as order_processing_fee,
        round(sum(order_pay), 2)::decimal(14, 2) as courier_order_sum,
        sum(tip_sum)::decimal(14, 2) as courier_tips_sum,
        round(sum(order_pay + tip_pay), 2)::decimal(14, 2) as courier_reward_sum
    from delivery_pay join dm_couriers on courier_key = courier_id
    group by all
)

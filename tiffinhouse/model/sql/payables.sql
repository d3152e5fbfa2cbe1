-- Both marts as one list.
-- uses: settlement_report, courier_ledger
select 'settlement_report' as mart, restaurant_key as payee_key, settlement_date as period_start,
    orders_count, orders_total_sum, order_processing_fee, restaurant_reward_sum as reward_sum
from settlement_report
union all
select 'courier_ledger', courier_key, make_date(settlement_year, settlement_month, 1),
    orders_count, orders_total_sum, order_processing_fee, courier_reward_sum
from courier_ledger

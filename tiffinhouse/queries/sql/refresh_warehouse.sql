-- uses: load_bonus_system, load_order_system, load_delivery_system, build_order_model
-- uses: build_delivery_model, settlement_report, courier_ledger
select table_name, stored_rows, control_sum::decimal(18, 2) as control_sum
from (
    select table_name, stored_rows, control_sum from build_delivery_model
    union all
    select table_name, stored_rows, if(table_name = 'dm_products', null, control_sum)
    from build_order_model
    union all select table_name, stored_rows, null from load_bonus_system
    union all select table_name, stored_rows, null from load_order_system
    union all select table_name, stored_rows, null from load_delivery_system
    union all
    select 'settlement_report', count(*), coalesce(sum(restaurant_reward_sum), 0)
    from settlement_report
    union all
    select 'courier_ledger', count(*), coalesce(sum(courier_reward_sum), 0) from courier_ledger
)

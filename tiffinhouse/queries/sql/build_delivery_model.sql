-- uses: stg_couriers, stg_deliveries, dm_couriers, dm_deliveries, fct_deliveries
select table_name, stored_rows, staged - stored_rows as held_back,
    control_sum::decimal(18, 2) as control_sum, tips_sum::decimal(18, 2) as tips_sum
from (
    select 'dm_couriers', count(*), (select count(*) from stg_couriers), null, null from dm_couriers
    union all
    select 'dm_deliveries', count(*), (select count(*) from stg_deliveries), null, null
    from dm_deliveries
    union all
    select 'fct_deliveries', count(*), (select count(*) from stg_deliveries),
        coalesce(sum(sum), 0), coalesce(sum(tip_sum), 0)
    from fct_deliveries
) loads(table_name, stored_rows, staged, control_sum, tips_sum)

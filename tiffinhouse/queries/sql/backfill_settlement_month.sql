-- uses: settlement_report, settlement_report_at_close
select restaurant_key, settlement_date, orders_count, orders_total_sum, restaurant_reward_sum,
    rebuilt
from (
    select *, true as rebuilt from settlement_report
    union all
    select *, false from settlement_report_at_close
)
where rebuilt = (settlement_date between '2022-03-01' and '2022-03-31')

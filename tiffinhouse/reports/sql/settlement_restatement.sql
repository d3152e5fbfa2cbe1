-- uses: settlement_report, settlement_report_at_close
select restaurant_key, settlement_date,
    case when o.orders_count is null then 'added' when n.orders_count is null then 'removed'
        else 'changed' end as change,
    o.orders_count as old_orders, n.orders_count as new_orders,
    o.restaurant_reward_sum as old_reward, n.restaurant_reward_sum as new_reward,
    (coalesce(new_reward, 0) - coalesce(old_reward, 0))::decimal(18, 2) as adjustment
from settlement_report_at_close o
full join settlement_report n using (restaurant_key, settlement_date)
where settlement_date < '2022-04-01'
    and (old_orders is distinct from new_orders or old_reward is distinct from new_reward)

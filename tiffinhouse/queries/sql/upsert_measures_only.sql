-- uses: settlement_report, settlement_report_at_close
select restaurant_key, settlement_date,
    coalesce(o.restaurant_name, n.restaurant_name) as restaurant_name,
    n.orders_count, n.orders_total_sum, n.restaurant_reward_sum,
    o.orders_count is not null as existed
from settlement_report n
left join settlement_report_at_close o using (restaurant_key, settlement_date)

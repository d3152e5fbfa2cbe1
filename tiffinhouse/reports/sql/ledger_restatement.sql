-- uses: courier_months, courier_months_at_close
select courier_key, settlement_year, settlement_month, o.tier as old_tier, n.tier as new_tier,
    o.courier_reward_sum as old_reward, n.courier_reward_sum as new_reward,
    (coalesce(new_reward, 0) - coalesce(old_reward, 0))::decimal(18, 2) as adjustment
from (select * from courier_months_at_close where accepted) o
full join (select * from courier_months where accepted) n
    using (courier_key, settlement_year, settlement_month, month_start)
where month_start < '2022-04-01'
    and (old_tier is distinct from new_tier or old_reward is distinct from new_reward)

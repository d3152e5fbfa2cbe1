-- Worked day by day, as the rule is stated.
-- uses: settlement_report
with recursive days as (
    select restaurant_key, settlement_date, restaurant_reward_sum as reward,
        row_number() over by_day as n, sum(restaurant_reward_sum) over by_day as earned_to_date
    from settlement_report
    window by_day as (partition by restaurant_key order by settlement_date)
),
dues as (
    select restaurant_key, n, reward::decimal(18, 2) as due from days where n = 1
    union all
    select d.restaurant_key, d.n, (d.reward + least(due, 0))::decimal(18, 2)
    from dues p join days d on d.restaurant_key = p.restaurant_key and d.n = p.n + 1
)
select restaurant_key, settlement_date, reward, earned_to_date::decimal(18, 2) as earned_to_date,
    greatest(due, 0) as payout, least(due, 0) as carried
from days join dues using (restaurant_key, n)

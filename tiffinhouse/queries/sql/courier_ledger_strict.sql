-- uses: courier_months
select settlement_year, settlement_month, count(*) as candidate_rows,
    count(*) filter (not accepted) as violating_rows,
    count(*) filter (stored) as stored_rows,
    coalesce(sum(courier_reward_sum) filter (stored), 0)::decimal(18, 2) as stored_reward
from (
    select *, month_start < '2022-04-01' as early,
        if(early, accepted, bool_and(accepted) over (partition by early)) as stored
    from courier_months
)
group by all

-- uses: typed_events, typed_entries
select event_id, account_id, rank_id, sum(bonus_grant)::decimal(18, 2) as granted,
    sum(round((product_cost - bonus_payment) * coalesce(bonus_percent, 0) * 0.01, 2))
        ::decimal(18, 2) as expected
from (
    select t.*, coalesce(p.rank_id, (select min(id) from bonus_ranks)) as rank_id
    from typed_entries t
    asof left join (
        select * from typed_events
        where event_type = 'user_rank' and rank_id is not null and event_ts is not null
        qualify row_number() over (partition by account_id, event_ts order by event_id desc) = 1
    ) p on p.account_id = t.account_id and t.event_ts > p.event_ts
)
left join bonus_ranks on id = rank_id
where account_id is not null and product_cost + bonus_payment + bonus_grant is not null
group by event_id, account_id, rank_id
having granted <> expected

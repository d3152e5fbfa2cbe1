-- uses: typed_events, bonus_payment_lines
select r.event_id, r.account_id, r.event_ts, r.balance as reported,
    coalesce(sum(bonus_grant - bonus_payment), 0)::decimal(18, 2) as computed,
    (reported - computed)::decimal(18, 2) as difference
from typed_events r
left join bonus_payment_lines p on p.account_id = r.account_id and p.event_ts <= r.event_ts
where r.event_type = 'user_balance' and r.event_ts is not null and r.account_id is not null
    and r.balance is not null
group by r.event_id, r.account_id, r.event_ts, r.balance

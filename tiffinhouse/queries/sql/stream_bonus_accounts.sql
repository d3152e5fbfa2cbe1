-- uses: typed_events
select account_id,
    last(balance order by event_ts, event_id)
        filter (event_type = 'user_balance' and balance is not null) as balance,
    last(rank_id order by event_ts, event_id)
        filter (event_type = 'user_rank' and rank_id is not null) as rank_id,
    count(distinct order_key) filter (event_type = 'bonus_transaction') as orders_count,
    max(event_ts) as last_event_ts
from typed_events
where event_type in ('bonus_transaction', 'user_balance', 'user_rank')
    and event_ts is not null and account_id is not null
group by account_id

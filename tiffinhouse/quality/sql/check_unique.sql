-- uses: last_users, typed_events, last_deliveries
select check_name, key_value, count(*) as row_count
from (
    select 'user_login', login from last_users
    union all select 'account_user', order_user_id from bonus_users
    union all select 'transaction_order', order_key from typed_events
        where event_type = 'bonus_transaction'
    union all select 'delivery_order', order_id from last_deliveries
) held(check_name, key_value)
where key_value is not null
group by all
having count(*) > 1

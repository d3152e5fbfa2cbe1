-- uses: typed_entries
select order_key, product_key, event_id, event_ts, account_id, bonus_payment, bonus_grant
from typed_entries
where event_id >= 0 and order_key is not null and product_key is not null
    and bonus_payment is not null and bonus_grant is not null
qualify row_number() over (
    partition by order_key, product_key order by event_id desc, position desc
) = 1

-- The current version of every order.
select _id as order_key, date, final_status, restaurant.id as restaurant_key, "user".id as user_key,
    order_items, statuses, update_ts, read_seq,
    coalesce(
        list_sum(list_transform(order_items, lambda i: i.price::decimal(28, 2) * i.quantity)), 0
    )::decimal(18, 2) as order_value
from order_docs
qualify row_number() over (partition by _id order by update_ts desc nulls last, read_seq desc) = 1

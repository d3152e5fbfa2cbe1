-- uses: last_orders
select order_key, update_ts, read_seq, final_status, restaurant_key, user_key, order_value
from last_orders
where update_ts > '2022-01-01'

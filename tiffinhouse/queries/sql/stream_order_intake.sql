select time_bucket(interval 15 minutes, date) as window_start, restaurant.id as restaurant_key,
    count(distinct _id) as orders_count,
    count(distinct _id) filter (final_status = 'CANCELLED') as cancelled_orders
from order_docs
where date is not null and restaurant.id is not null
group by all

-- uses: last_items, dm_orders, dm_products, bonus_payment_lines
select order_key, product_key, quantity as count, price,
    (price::decimal(28, 2) * quantity)::decimal(14, 2) as total_sum, bonus_payment, bonus_grant
from last_items join bonus_payment_lines using (order_key, product_key)
where price is not null and quantity is not null
    and order_key in (select order_key from dm_orders where order_status <> 'CANCELLED')
    and product_key in (select product_id from dm_products)
qualify row_number() over (partition by order_key, product_key order by position desc) = 1

-- uses: last_items, bonus_payment_lines
select order_key, product_key,
    case
        when line_total is null then 'no_item'
        when bonus_payment is not null and final_status = 'CANCELLED' then 'cancelled_order'
        when bonus_payment > line_total then 'overpaid'
        when bonus_payment is null and final_status = 'CLOSED' then 'no_payment'
    end as finding,
    line_total, bonus_payment
from (
    select *, (price::decimal(28, 2) * quantity)::decimal(18, 2) as line_total
    from last_items
    where product_key is not null and line_total is not null
    qualify row_number() over (partition by order_key, product_key order by position desc) = 1
)
full join bonus_payment_lines using (order_key, product_key)
where finding is not null

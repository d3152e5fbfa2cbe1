-- uses: stg_bonus_users, stg_bonus_ranks, fct_product_sales, dm_orders
select account_id, user_key, paid, r.id as rank_id, r.name as rank_name,
    ((select min(min_payment_threshold) from stg_bonus_ranks where min_payment_threshold > paid)
        - paid)::decimal(19, 5) as to_next_rank
from (
    select id as account_id, order_user_id as user_key,
        coalesce(sum(total_sum - bonus_payment), 0)::decimal(18, 2) as paid
    from stg_bonus_users
    left join dm_orders o on o.user_key = order_user_id and order_status = 'CLOSED'
    left join fct_product_sales using (order_key)
    group by id, order_user_id
)
left join stg_bonus_ranks r on min_payment_threshold <= paid
qualify row_number() over (
    partition by account_id order by min_payment_threshold desc, r.id desc
) = 1

-- uses: last_items
with members as (
    select *, count(*) over (partition by product_key) as baskets
    from (
        select distinct order_key, product_key from last_items
        where final_status = 'CLOSED' and product_key is not null
    )
)
select a.product_key as product_a, b.product_key as product_b, count(*) as baskets,
    a.baskets as baskets_a, b.baskets as baskets_b,
    count(*) * (select count(distinct order_key) from members) / (a.baskets * b.baskets) as lift
from members a join members b on a.order_key = b.order_key and a.product_key < b.product_key
group by a.product_key, b.product_key, a.baskets, b.baskets
having count(*) >= 2

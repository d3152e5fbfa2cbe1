-- uses: fct_product_sales
select order_key, product_key, total_sum, greatest(count(*) over () - 100000, 0) as rows_cut
from fct_product_sales
order by order_key, product_key
limit 100000

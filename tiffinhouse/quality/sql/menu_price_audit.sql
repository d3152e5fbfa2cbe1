-- uses: last_items
select order_key, position::int as position, product_key, price as charged_price, menu_price,
    ((price - menu_price)::decimal(28, 2) * quantity)::decimal(18, 2) as overcharge
from (
    select i.*, list_filter(menu, lambda entry: entry._id = product_key)[-1].price as menu_price
    from (select * from last_items where final_status = 'CLOSED' and date is not null) i
    asof join (
        select * from restaurant_docs
        where update_ts is not null
        qualify row_number() over (partition by _id, update_ts order by read_seq desc) = 1
    ) r on r._id = i.restaurant_key and i.date >= r.update_ts
)
where price <> menu_price

-- uses: last_orders
select order_key, ts, year(ts)::int as year, month(ts)::int as month, day(ts)::int as day,
    strftime(ts, '%H:%M:%S') as time, ts::date as date
from (select order_key, date_trunc('second', date) as ts, update_ts from last_orders)
where update_ts > '2022-01-01' and ts is not null

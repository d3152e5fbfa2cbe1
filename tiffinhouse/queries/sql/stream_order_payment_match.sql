-- uses: typed_events
select o.order_key, order_ts, count(event_id) as transactions, min(event_id) as first_event_id,
    count(event_id) = 0 as overdue
from (select distinct _id as order_key, date as order_ts from order_docs where date is not null) o
left join (select * from typed_events where event_type = 'bonus_transaction') e
    on e.order_key = o.order_key and event_ts between order_ts and order_ts + interval 15 minutes
group by o.order_key, order_ts

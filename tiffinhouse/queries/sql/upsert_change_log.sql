-- uses: typed_deliveries
with sides as (
    select *, read_at < '2022-04-01' as early
    from typed_deliveries
    where delivery_id is not null
    qualify row_number() over (partition by delivery_id, early order by read_seq desc) = 1
)
select delivery_id,
    case
        when o.read_seq is null then 'inserted'
        when n.read_seq is null then 'kept'
        when (o.rate, o.sum, o.tip_sum) is not distinct from (n.rate, n.sum, n.tip_sum)
            then 'unchanged'
        else 'updated'
    end as action,
    if(n.read_seq is null, o.rate, n.rate) as rate,
    if(n.read_seq is null, o.sum, n.sum) as sum,
    if(n.read_seq is null, o.tip_sum, n.tip_sum) as tip_sum,
    o.rate as old_rate, o.tip_sum as old_tip_sum
from (select * from sides where early) o
full join (select * from sides where not early) n using (delivery_id)

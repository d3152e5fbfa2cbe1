-- Each delivery fact with the tier of its courier's month and its unrounded pay.
-- uses: fct_deliveries
select *,
    greatest(sum * share, floor)::decimal(18, 4) as order_pay,
    floor > sum * share as floor_applied,
    (tip_sum * 0.95)::decimal(18, 4) as tip_pay
from (
    select *, date_trunc('month', order_ts)::date as month_start,
        case
            when 10 * sum(rate) over month < 40 * count(*) over month then 1
            when 10 * sum(rate) over month < 45 * count(*) over month then 2
            when 10 * sum(rate) over month < 49 * count(*) over month then 3
            else 4
        end as tier
    from fct_deliveries
    window month as (partition by courier_key, date_trunc('month', order_ts))
)
join (values (1, 0.05, 100), (2, 0.07, 150), (3, 0.08, 175), (4, 0.10, 200)) t(tier, share, floor)
    using (tier)

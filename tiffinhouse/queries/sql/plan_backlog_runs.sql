with recursive backlog as (
    select *, count(*) over (order by update_ts) as up_to
    from (select distinct read_seq, _id, update_ts from order_docs where update_ts > '2022-01-01')
),
runs(run_no, taken_before, taken) as (
    select 0, 0::bigint, 0::bigint
    union all
    select run_no + 1, taken, coalesce(
        (select min(up_to) from backlog where up_to >= taken + 10000),
        (select count(*) from backlog))
    from runs
    where taken < (select count(*) from backlog)
)
select run_no,
    lag(max(update_ts), 1, timestamp '2022-01-01') over (order by run_no) as cursor_before,
    max(update_ts) as cursor_after, count(*) as documents, count(distinct _id) as orders_count
from runs join backlog on up_to > taken_before and up_to <= taken
group by run_no

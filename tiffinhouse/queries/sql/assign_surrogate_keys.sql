select object_id, row_number() over (order by load_no, read_seq) as id, load_no
from (
    select _id as object_id, read_seq, if(read_at < '2022-04-01', 1, 2) as load_no
    from order_docs
    qualify row_number() over (partition by _id order by load_no, read_seq) = 1
)

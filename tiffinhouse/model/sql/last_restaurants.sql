-- The current version of every restaurant.
select * from restaurant_docs
qualify row_number() over (partition by _id order by update_ts desc nulls last, read_seq desc) = 1

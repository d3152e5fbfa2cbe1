-- uses: refresh_warehouse, table_keys
-- uses: refresh_warehouse_before_last_day, table_keys_before_last_day
select table_name, earlier.stored_rows as rows_before,
    later.stored_rows - coalesce(kept, 0) as added_rows,
    earlier.stored_rows - coalesce(kept, 0) as removed_rows,
    later.stored_rows, earlier.control_sum as sum_before, later.control_sum
from refresh_warehouse later
join refresh_warehouse_before_last_day earlier using (table_name)
left join (
    select table_name, count(*) as kept
    from table_keys join table_keys_before_last_day using (table_name, row_key)
    group by all
) using (table_name)

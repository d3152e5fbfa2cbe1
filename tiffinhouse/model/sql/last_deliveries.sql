-- The last record of every delivery.
-- uses: typed_deliveries
select * from typed_deliveries
where delivery_id is not null
qualify row_number() over (partition by delivery_id order by read_seq desc) = 1

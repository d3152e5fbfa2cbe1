-- uses: payables
select * exclude (order_processing_fee) from payables

-- uses: courier_ledger
select * exclude (courier_name, order_processing_fee) from courier_ledger

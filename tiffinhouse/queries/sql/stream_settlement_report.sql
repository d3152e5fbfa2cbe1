-- uses: settlement_report
select * exclude (restaurant_name) from settlement_report

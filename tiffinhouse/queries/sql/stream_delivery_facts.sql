-- uses: fct_deliveries
select * from fct_deliveries

-- uses: courier_months
select * exclude (month_start, tier, accepted) from courier_months where accepted

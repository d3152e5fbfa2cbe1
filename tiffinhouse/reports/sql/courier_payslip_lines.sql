-- uses: delivery_pay, courier_months
select delivery_key, courier_key, month_start, tier, order_pay, floor_applied, tip_pay
from delivery_pay
semi join (select * from courier_months where accepted) using (courier_key, month_start)

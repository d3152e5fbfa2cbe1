select * from (
    select id, name, coalesce(bonus_percent, 0) as bonus_percent,
        coalesce(min_payment_threshold, 0) as min_payment_threshold
    from bonus_ranks
)
where id > -1 and name is not null and bonus_percent >= 0 and min_payment_threshold >= 0

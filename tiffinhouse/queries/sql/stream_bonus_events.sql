-- uses: stg_bonus_events
select * from stg_bonus_events

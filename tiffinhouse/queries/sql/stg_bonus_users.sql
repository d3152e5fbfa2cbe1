select id, order_user_id from bonus_users where id > -1 and order_user_id is not null

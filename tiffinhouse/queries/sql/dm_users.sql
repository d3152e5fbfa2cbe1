-- uses: last_users
select _id as user_id, name as user_name, login as user_login
from last_users
where update_ts > '2022-01-01' and name is not null and login is not null

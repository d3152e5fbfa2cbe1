select id, event_ts, event_type, event_value
from bonus_outbox
where id > -1 and event_ts is not null and event_type is not null and event_value is not null

FROM {{reading_event_time}}

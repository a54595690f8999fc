FROM temperature_log UNION ALL BY NAME FROM topic_log

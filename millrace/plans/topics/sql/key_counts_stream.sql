SELECT topic, msg_key, count(*) AS records
FROM topic_log
WHERE topic IN ('customers', 'prices')
GROUP BY ALL

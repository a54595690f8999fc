SELECT
    topic, count(*) AS records, count(*) - count(msg_body) AS null_bodies,
    sum(strlen(msg_body))::BIGINT AS total_bytes, min(strlen(msg_body)) AS min_bytes,
    max(strlen(msg_body)) AS max_bytes, avg(strlen(msg_body)) AS mean_bytes
FROM {{both_logs}}
GROUP BY topic

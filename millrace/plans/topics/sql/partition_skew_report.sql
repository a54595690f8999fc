WITH per_key AS (SELECT topic, partition_no, msg_key, count(*) AS n FROM {{both_logs}} GROUP BY ALL)
SELECT
    topic, partition_no, sum(n)::BIGINT AS records, count(msg_key) AS distinct_keys,
    sum(n) / avg(sum(n)) OVER (PARTITION BY topic) AS load_ratio,
    first(msg_key ORDER BY n DESC, msg_key) FILTER (msg_key IS NOT NULL) AS top_key,
    coalesce(max(n) FILTER (msg_key IS NOT NULL), 0) AS top_key_records
FROM per_key
GROUP BY topic, partition_no

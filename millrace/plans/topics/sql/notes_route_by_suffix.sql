SELECT
    partition_no, offset_no, msg_key,
    if(
        NOT contains(msg_key[2:], '.'),
        0,
        (try_cast(regexp_extract(msg_key, '\.([+-]?[0-9]+)$', 1) AS INT) % 4 + 4) % 4
    ) AS target_partition
FROM topic_log
WHERE topic = 'notes'

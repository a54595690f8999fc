WITH counts AS (
    SELECT msg_key AS word, msg_body::BIGINT AS table_count
    FROM topic_log
    WHERE topic = 'word-counts' AND (msg_body IS NULL OR regexp_full_match(msg_body, '[0-9]{1,18}'))
    QUALIFY row_number() OVER (
        PARTITION BY msg_key ORDER BY record_ts DESC, partition_no DESC, offset_no DESC
    ) = 1
)
SELECT partition_no, offset_no, pos, word, table_count
FROM {{sentence_words}} LEFT JOIN counts USING (word)

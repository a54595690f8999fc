SELECT
    partition_no, offset_no, pos, word, record_ts,
    row_number() OVER (PARTITION BY word ORDER BY record_ts, partition_no, offset_no, pos)
        AS count_so_far
FROM {{sentence_words}}

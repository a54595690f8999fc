WITH ticks AS (
    SELECT DISTINCT to_timestamp((floor(epoch(record_ts) / 3600) + 1) * 3600) AS tick_end
    FROM topic_log
    WHERE topic = 'sentences'
)
SELECT tick_end, word, count(*) AS count_so_far
FROM ticks JOIN {{sentence_words}} ON record_ts < tick_end
GROUP BY ALL

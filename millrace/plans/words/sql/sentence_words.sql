-- The lower-cased words of each sentence, without trailing empty ones.
WITH pieces AS (
    SELECT *, string_split_regex(regexp_replace(lower(msg_body), '\W+$', ''), '\W+') AS words
    FROM topic_log
    WHERE topic = 'sentences' AND NOT regexp_full_match(lower(msg_body), '\W+')
)
SELECT
    partition_no, offset_no, generate_subscripts(words, 1)::INT - 1 AS pos, unnest(words) AS word,
    msg_key, record_ts
FROM pieces

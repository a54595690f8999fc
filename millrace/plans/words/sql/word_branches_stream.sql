SELECT
    CASE word[1] WHEN 'a' THEN 'A' WHEN 'b' THEN 'B' ELSE 'C' END AS branch,
    if(word[1] = 'a', 'a', word) AS out_key,
    sum(if(word[1] = 'a', length(word), 1))::BIGINT AS amount
FROM {{sentence_words}}
GROUP BY ALL

SELECT word, count(*) AS occurrences, printf('%-15s->%4d', word, count(*)) AS line
FROM {{sentence_words}}
GROUP BY word

SELECT body ->> 'title' AS title, count(*) AS records
FROM {{topic_bodies}}
WHERE topic = 'notes'
GROUP BY ALL

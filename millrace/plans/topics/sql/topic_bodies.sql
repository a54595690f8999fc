-- Topic records with their parsed `body`, which is null unless it is a JSON object.
SELECT
    *, if(json_type(try_cast(msg_body AS JSON)) = 'OBJECT', msg_body::JSON, NULL) AS body
FROM topic_log

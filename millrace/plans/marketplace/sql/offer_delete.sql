WITH requests AS (
    SELECT *, row_number() OVER (PARTITION BY offer_id ORDER BY received_at, request_id) AS attempt
    FROM (SELECT DISTINCT * FROM write_requests WHERE entity = 'offer' AND verb = 'delete')
)
SELECT
    request_id, r.offer_id, if(o.offer_id IS NULL, 'not_found', 'deleted') AS outcome, model_id,
    seller_id, price
FROM requests r LEFT JOIN offers o ON r.offer_id = o.offer_id AND attempt = 1

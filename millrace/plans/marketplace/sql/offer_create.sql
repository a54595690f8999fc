WITH decided AS (
    SELECT
        *,
        CASE
            WHEN NOT valid OR (offer.created_on IS NOT NULL AND created_on IS NULL) THEN 'invalid'
            WHEN seller_id IS NOT NULL AND seller_id NOT IN (SELECT account_id FROM accounts)
                THEN 'unknown_seller'
            ELSE 'created'
        END AS outcome
    FROM (SELECT *, coalesce(nested_seller_id, flat_seller_id) AS seller_id FROM {{offer_forms}})
    WHERE verb = 'create'
), new_offers AS (
    SELECT
        request_id,
        (SELECT coalesce(max(offer_id), 0) FROM offers)
            + row_number() OVER (ORDER BY received_at, request_id) AS offer_id,
        model_id, seller_id, offer.price AS price,
        coalesce(created_on::TIMESTAMP AT TIME ZONE 'UTC', received_at) AS created,
        created AS modified
    FROM decided
    WHERE outcome = 'created'
)
FROM (SELECT request_id, outcome FROM decided) LEFT JOIN new_offers USING (request_id)

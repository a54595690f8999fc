WITH last_accepted AS (
    SELECT f.*, o.seller_id, count(*) OVER (PARTITION BY offer_id) AS updates
    FROM {{offer_forms}} f JOIN offers o USING (offer_id)
    WHERE verb = 'update' AND valid AND regexp_full_match(model, '[0-9]+')
        AND (nested_seller_id IS NULL OR nested_seller_id = o.seller_id)
    QUALIFY row_number() OVER (PARTITION BY offer_id ORDER BY received_at DESC, request_id DESC) = 1
)
SELECT
    offer_id, model_id, seller_id, offer.build_year, offer.mileage, offer.description, offer.price,
    received_at AS modified, updates
FROM last_accepted
UNION ALL
SELECT offer_id, model_id, seller_id, build_year, mileage, description, price, modified, 0
FROM offers ANTI JOIN last_accepted USING (offer_id)

-- The distinct offer requests with their text fields converted, and whether each form is valid.
WITH requests AS (
    SELECT DISTINCT *, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) AS space
    FROM write_requests
    WHERE entity = 'offer'
)
SELECT
    *,
    list_intersect([trim(offer.category, space)], ['CAR', 'BUS', 'TRUCK', 'MOTORCYCLE'])[1]
        AS category,
    list_intersect([trim(offer.engine, space)], ['GASOLINE', 'DIESEL', 'ELECTRIC', 'HYBRID'])[1]
        AS engine,
    list_intersect([trim(offer.transmission, space)], ['AUTOMATIC', 'SEMI_AUTOMATIC', 'MANUAL'])[1]
        AS transmission,
    trim(offer.model, space) AS model,
    if(regexp_full_match(model, '[+-]?[0-9]+'), try_cast(model AS BIGINT), NULL) AS model_id,
    if(
        regexp_full_match(offer.created_on, '[0-9]{2}\.[0-9]{2}\.[0-9]{4}'),
        try_strptime(offer.created_on, '%d.%m.%Y')::DATE,
        NULL
    ) AS created_on,
    coalesce(
        category || engine || transmission IS NOT NULL
        AND regexp_full_match(model, '[+-]?[0-9]+')
        AND try_cast(model AS BIGINT) IN (SELECT m.model_id FROM vehicle_models m)
        AND offer.build_year >= 1900 AND offer.mileage > 0
        AND offer.price > 0 AND NOT isnan(offer.price)
        AND length(coalesce(offer.description, '')) <= 512,
        false
    ) AS valid
FROM requests

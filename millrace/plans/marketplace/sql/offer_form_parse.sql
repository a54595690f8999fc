SELECT
    request_id, category, engine, transmission, model_id, created_on,
    list_sort(list_distinct([
        if(offer.category IS NOT NULL AND category IS NULL, 'category', NULL),
        if(offer.engine IS NOT NULL AND engine IS NULL, 'engine', NULL),
        if(offer.transmission IS NOT NULL AND transmission IS NULL, 'transmission', NULL),
        if(model <> '' AND model_id IS NULL, 'model', NULL),
        if(offer.created_on IS NOT NULL AND created_on IS NULL, 'created_on', NULL)
    ])) AS failed_fields
FROM {{offer_forms}}
WHERE verb IN ('create', 'update')

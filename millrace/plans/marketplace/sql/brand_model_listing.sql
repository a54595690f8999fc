WITH brands AS (
    SELECT code_id AS brand_id, name AS brand FROM code_lists WHERE list_name = 'brand'
), models AS (
    SELECT
        brand_id,
        list(model_id ORDER BY lower(name) NULLS LAST, model_id) AS ids,
        list(name ORDER BY lower(name) NULLS LAST, model_id) AS names
    FROM vehicle_models
    GROUP BY brand_id
)
SELECT
    brand_id, brand, row_number() OVER (ORDER BY lower(brand) NULLS LAST, brand_id) AS sort_no,
    coalesce(ids, []) AS model_ids, coalesce(names, []) AS model_names
FROM brands LEFT JOIN models USING (brand_id)

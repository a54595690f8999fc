WITH checked(entity, row_id, failures) AS (
    SELECT 'brand', code_id, MAP {'name': if(length(name) NOT BETWEEN 2 AND 40, 'length', NULL)}
    FROM code_lists
    WHERE list_name = 'brand'
    UNION ALL
    SELECT 'model', model_id, MAP {
        'name': if(length(name) NOT BETWEEN 1 AND 40, 'length', NULL),
        'start_year': if(start_year < 1900, 'range', NULL),
        'end_year': if(end_year < 1900, 'range', NULL),
        'image_url': if(length(image_url) NOT BETWEEN 8 AND 512, 'length', NULL)
    }
    FROM vehicle_models
    UNION ALL
    SELECT 'account', account_id, MAP {
        'first_name': if(length(first_name) NOT BETWEEN 2 AND 20, 'length', NULL),
        'last_name': if(length(last_name) NOT BETWEEN 2 AND 20, 'length', NULL),
        'username': if(length(username) NOT BETWEEN 3 AND 50, 'length', NULL),
        'password': CASE
            WHEN password IS NULL THEN 'required'
            WHEN length(password) NOT BETWEEN 4 AND 20 THEN 'length'
        END,
        'market_roles': if(len(market_roles) > 0, NULL, 'required')
    }
    FROM accounts
    UNION ALL
    SELECT 'offer', offer_id, MAP {
        'build_year': if(build_year < 1900, 'range', NULL),
        'mileage': if(mileage <= 0, 'range', NULL),
        'price': if(price <= 0 OR isnan(price), 'range', NULL),
        'description': if(length(description) > 512, 'length', NULL)
    }
    FROM offers
)
FROM (
    SELECT
        entity, row_id, unnest(map_keys(failures)) AS field_name,
        unnest(map_values(failures)) AS rule_kind
    FROM checked
)
WHERE rule_kind IS NOT NULL

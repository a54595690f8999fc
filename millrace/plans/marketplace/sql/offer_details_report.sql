SELECT
    offer_id,
    concat_ws(' ', build_year, b.name, m.name) AS heading,
    printf('$%d • %d km', round_even(price, 0)::BIGINT, mileage) AS price_line,
    printf(
        '%s, %s transmission',
        upper(engine[1]) || lower(engine[2:]),
        upper(transmission[1]) || lower(transmission[2:])
    ) AS drive_line,
    strftime(created AT TIME ZONE 'UTC', 'Offer created: %d %b, %Y') AS created_line
FROM offers
JOIN vehicle_models m USING (model_id)
JOIN code_lists b ON b.code_id = brand_id AND list_name = 'brand'
WHERE isfinite(price)

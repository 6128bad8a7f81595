-- The kept copy of each store.
SELECT * EXCLUDE (delivered), TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at
FROM store_readings
WHERE store_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id
    ORDER BY received_at DESC, store_name, city, format, opening_year, floor_area_m2
) = 1

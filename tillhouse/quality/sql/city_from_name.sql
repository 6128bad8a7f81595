SELECT store_id, store_name, city,
       regexp_extract_all(store_name, '[^[:space:]]+')[2] AS derived_city,
       derived_city = city AS same_city
FROM silver_stores

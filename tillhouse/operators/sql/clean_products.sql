SELECT * REPLACE (price_eur::DOUBLE AS price_eur) FROM silver_products

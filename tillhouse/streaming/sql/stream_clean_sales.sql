SELECT * EXCLUDE (ingested_at) FROM clean_sales

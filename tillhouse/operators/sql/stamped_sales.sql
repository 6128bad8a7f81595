SELECT *, TIMESTAMPTZ '2025-02-01 00:00:00+00' AS ingested_at FROM raw_sales

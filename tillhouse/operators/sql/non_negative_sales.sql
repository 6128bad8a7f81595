SELECT * FROM typed_sales WHERE revenue_eur >= 0

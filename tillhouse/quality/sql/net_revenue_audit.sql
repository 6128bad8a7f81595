SELECT * FROM recomputed_revenue WHERE round(abs(difference) * 100) > 1

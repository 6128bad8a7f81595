WITH amounts AS (SELECT DISTINCT transaction_id, received_at, revenue_eur FROM sales_readings)
SELECT booking.transaction_id,
       booking.received_at AS booked_at,
       reversal.received_at AS reversed_at,
       booking.revenue_eur::DOUBLE AS amount
FROM amounts AS booking
JOIN amounts AS reversal
    ON reversal.transaction_id = booking.transaction_id
    AND reversal.revenue_eur = -booking.revenue_eur
WHERE booking.revenue_eur > 0
  AND reversal.received_at BETWEEN booking.received_at AND booking.received_at + INTERVAL 720 HOUR

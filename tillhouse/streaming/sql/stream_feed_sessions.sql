WITH arrivals AS (
    SELECT store_id, received_at, count(*) AS lines,
           lag(received_at) OVER (PARTITION BY store_id ORDER BY received_at) AS previous
    FROM raw_sales
    WHERE store_id <> ''
    GROUP BY store_id, received_at
), numbered AS (
    SELECT *, count(*) FILTER (received_at > previous + INTERVAL 72 HOUR)
                  OVER (PARTITION BY store_id ORDER BY received_at) AS spell
    FROM arrivals
)
SELECT store_id,
       min(received_at) AS first_received,
       max(received_at) AS last_received,
       sum(lines)::BIGINT AS row_count,
       count(*) AS deliveries,
       if(spell > 0, (epoch_us(min(received_at)) - epoch_us(min(previous))) // 1000000, NULL)
           AS silence_seconds
FROM numbered
GROUP BY store_id, spell

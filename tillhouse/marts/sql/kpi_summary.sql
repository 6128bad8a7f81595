SELECT cents / 100 AS total_revenue, transactions, stores,
       (2 * ticket_cents + stores) // nullif(2 * stores, 0) / 100 AS mean_store_avg_ticket,
       (2 * cents + transactions) // nullif(2 * transactions, 0) / 100 AS avg_ticket
FROM (
    SELECT coalesce(sum(round(total_revenue * 100)::HUGEINT), 0) AS cents,
           coalesce(sum(transactions), 0)::BIGINT AS transactions,
           count(*) AS stores,
           sum(round(avg_ticket * 100)::HUGEINT) AS ticket_cents
    FROM revenue_by_store
)

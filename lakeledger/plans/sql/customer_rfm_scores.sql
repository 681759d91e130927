-- Recency, frequency and spending per customer, each scored by how many customers do strictly worse.
SELECT customer_id, recency_days, frequency, monetary,
       CAST(1 + 5 * (rank() OVER (ORDER BY recency_days DESC) - 1) // count(*) OVER () AS INTEGER) AS recency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY frequency) - 1) // count(*) OVER () AS INTEGER) AS frequency_score,
       CAST(1 + 5 * (rank() OVER (ORDER BY monetary) - 1) // count(*) OVER () AS INTEGER) AS monetary_score
FROM (
  SELECT customer_id, CAST(DATE '2025-12-15' - max(sale_date) AS INTEGER) AS recency_days,
         count(*) AS frequency, CAST(sum(total_amount) AS DECIMAL(22,2)) AS monetary
  FROM valid WHERE customer_id IS NOT NULL AND sale_date <= DATE '2025-12-15' GROUP BY customer_id
)

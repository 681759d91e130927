-- The three products that fit a customer's purchases best and that they have not bought.
SELECT customer_id, rank, product_name, score FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY customer_id ORDER BY score DESC, product_name) AS INTEGER) AS rank
  FROM (
    WITH bought AS (
      SELECT DISTINCT customer_id, lower(trim(product_name, ' ')) AS p FROM valid
      WHERE customer_id IS NOT NULL AND product_name IS NOT NULL
    ),
    buyers AS (SELECT p, count(*) AS n FROM bought GROUP BY p),
    alike AS (
      SELECT a.p AS p, b.p AS q, count(*) / sqrt(any_value(x.n) * any_value(y.n)) AS similarity
      FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.p <> b.p
      JOIN buyers x ON x.p = a.p JOIN buyers y ON y.p = b.p GROUP BY a.p, b.p
    )
    SELECT customer_id, q AS product_name, round(sum(similarity), 6) AS score
    FROM bought JOIN alike USING (p)
    WHERE (customer_id, q) NOT IN (SELECT (customer_id, p) FROM bought)
    GROUP BY customer_id, q
  ) WHERE score > 0
) WHERE rank <= 3

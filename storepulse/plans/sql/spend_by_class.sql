-- Trailing spend by latest class (DuckDB).
SELECT c.classification, CAST(count(*) AS BIGINT) AS customers, CAST(count(s.tax_id) AS BIGINT) AS with_spend,
  avg(s.avg_ticket) AS avg_ticket_mean, CAST(sum(s.spending) AS DECIMAL(38, 2)) AS spending_total
FROM customer_latest_class c LEFT JOIN customer_trailing_spend s ON c.tax_id = s.tax_id
GROUP BY c.classification

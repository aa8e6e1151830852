-- Hundred highest-spending latest detractors (DuckDB).
SELECT rank, tax_id, spending, avg_ticket, last_date FROM (
  SELECT CAST(ROW_NUMBER() OVER (ORDER BY s.spending DESC, c.tax_id ASC) AS BIGINT) AS rank, c.tax_id, s.spending, s.avg_ticket, c.last_date
  FROM customer_latest_class c JOIN customer_trailing_spend s ON c.tax_id = s.tax_id
  WHERE c.classification = 'detractor' AND s.spending IS NOT NULL
) AS r WHERE rank <= 100

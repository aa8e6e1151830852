-- Answers per month by reporting date and by order date (DuckDB).
WITH months AS (
  SELECT month FROM nps_consolidated
  UNION SELECT CAST(date_trunc('month', order_date) AS DATE) FROM nps_consolidated WHERE order_date IS NOT NULL
)
SELECT m.month,
  CAST((SELECT count(DISTINCT response_id) FROM nps_consolidated c WHERE c.month = m.month) AS BIGINT) AS by_reporting_date,
  CAST((SELECT count(DISTINCT response_id) FROM nps_consolidated c
        WHERE c.order_date IS NOT NULL AND CAST(date_trunc('month', c.order_date) AS DATE) = m.month) AS BIGINT) AS by_order_date,
  CAST((SELECT count(DISTINCT response_id) FROM nps_consolidated c WHERE c.month = m.month
        AND NOT EXISTS (SELECT 1 FROM nps_consolidated o WHERE o.response_id = c.response_id AND o.order_date IS NOT NULL)) AS BIGINT) AS without_order
FROM months m

-- Month-over-month NPS change per store (DuckDB).
WITH m AS (
  SELECT store_id, month,
    round(CAST(p - d AS DOUBLE) / NULLIF(p + n + d, 0) * 100, 0) + 0.0 AS nps
  FROM (
    SELECT store_id, month,
      count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS p,
      count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS n,
      count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS d
    FROM nps_consolidated WHERE store_id IS NOT NULL GROUP BY store_id, month
  ) AS c
)
SELECT a.store_id, a.month, a.nps, b.nps AS prev_nps, a.nps - b.nps AS variance
FROM m a LEFT JOIN m b ON b.store_id = a.store_id AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)

-- NPS of respondents per purchase-frequency band (DuckDB).
SELECT frequency_band, customers, promoters, neutrals, detractors,
  round(CAST(promoters - detractors AS DOUBLE) / customers * 100, 0) + 0.0 AS nps
FROM (
  SELECT CASE WHEN order_count = 1 THEN '1x' WHEN order_count BETWEEN 2 AND 3 THEN '2-3x'
              WHEN order_count BETWEEN 4 AND 6 THEN '4-6x' ELSE '7x or more' END AS frequency_band,
    CAST(count(*) AS BIGINT) AS customers,
    CAST(count(CASE WHEN classification = 'promoter' THEN 1 END) AS BIGINT) AS promoters,
    CAST(count(CASE WHEN classification = 'neutral' THEN 1 END) AS BIGINT) AS neutrals,
    CAST(count(CASE WHEN classification = 'detractor' THEN 1 END) AS BIGINT) AS detractors
  FROM orders_per_customer GROUP BY 1
) AS b

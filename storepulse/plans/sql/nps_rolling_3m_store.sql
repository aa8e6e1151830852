-- Rolling three-month NPS per store (DuckDB).
WITH keys AS (SELECT DISTINCT store_id, month FROM nps_consolidated WHERE store_id IS NOT NULL)
SELECT store_id, month, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps
FROM (
  SELECT k.store_id, k.month,
    CAST(count(DISTINCT CASE WHEN c.classification = 'promoter' THEN c.response_id END) AS BIGINT) AS promoters,
    CAST(count(DISTINCT CASE WHEN c.classification = 'neutral' THEN c.response_id END) AS BIGINT) AS neutrals,
    CAST(count(DISTINCT CASE WHEN c.classification = 'detractor' THEN c.response_id END) AS BIGINT) AS detractors
  FROM keys k JOIN nps_consolidated c
    ON c.store_id = k.store_id AND c.month <= k.month AND c.month >= CAST(k.month - INTERVAL 2 MONTH AS DATE)
  GROUP BY k.store_id, k.month
) AS x

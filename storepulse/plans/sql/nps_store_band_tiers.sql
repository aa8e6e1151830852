-- Stores grouped by their own NPS band (DuckDB).
WITH per_store AS (
  SELECT store_id, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated WHERE store_id IS NOT NULL GROUP BY store_id
), tiers AS (
  SELECT store_id,
    CASE WHEN promoters + neutrals + detractors = 0 THEN 'None'
         WHEN CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 < 0 THEN 'Critical' WHEN CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 <= 50 THEN 'Quality' ELSE 'Excellence' END AS tier
  FROM per_store
)
SELECT tier, stores, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps
FROM (
  SELECT t.tier,
    CAST((SELECT count(*) FROM tiers t2 WHERE t2.tier = t.tier) AS BIGINT) AS stores,
    CAST(count(DISTINCT CASE WHEN c.classification = 'promoter' THEN c.response_id END) AS BIGINT) AS promoters,
    CAST(count(DISTINCT CASE WHEN c.classification = 'neutral' THEN c.response_id END) AS BIGINT) AS neutrals,
    CAST(count(DISTINCT CASE WHEN c.classification = 'detractor' THEN c.response_id END) AS BIGINT) AS detractors
  FROM tiers t JOIN nps_consolidated c ON c.store_id = t.store_id
  GROUP BY t.tier
) AS x

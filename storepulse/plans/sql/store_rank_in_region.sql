-- Monthly store rank within region, 10+ answers (DuckDB).
WITH s AS (
  SELECT region_id, month, store_id, promoters + neutrals + detractors AS respondents,
    CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 AS score
  FROM (SELECT region_id, month, store_id, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated
        WHERE store_id IS NOT NULL AND region_id IS NOT NULL GROUP BY region_id, month, store_id) AS c
)
SELECT a.region_id, a.month, a.store_id, CAST(a.respondents AS BIGINT) AS respondents, round(a.score, 0) + 0.0 AS nps,
  CAST(1 + (SELECT count(*) FROM s b WHERE b.region_id = a.region_id AND b.month = a.month AND b.respondents >= 10 AND b.score > a.score) AS BIGINT) AS rank
FROM s a
WHERE a.respondents >= 10

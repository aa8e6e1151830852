-- Store NPS with its 95% margin of error (DuckDB).
SELECT store_id, CAST(n AS BIGINT) AS respondents, 100.0 * (promoters - detractors) / n AS nps,
  1.96 * 100 * sqrt(greatest(((promoters + detractors) / n - pow((promoters - detractors) / n, 2)) / n, 0.0)) AS margin
FROM (
  SELECT store_id, promoters, neutrals, detractors, CAST(promoters + neutrals + detractors AS DOUBLE) AS n
  FROM (SELECT store_id, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated WHERE store_id IS NOT NULL GROUP BY store_id) AS c
) AS x
WHERE n > 0

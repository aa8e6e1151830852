-- Ten best and worst stores with 30+ answers (DuckDB).
WITH s AS (
  SELECT store_id, promoters + neutrals + detractors AS respondents,
    CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 AS score
  FROM (SELECT store_id, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated WHERE store_id IS NOT NULL GROUP BY store_id) AS c
), e AS (SELECT * FROM s WHERE respondents >= 30)
SELECT side, rank, store_id, respondents, round(score, 0) + 0.0 AS nps FROM (
  SELECT 'top' AS side, CAST(ROW_NUMBER() OVER (ORDER BY score DESC, store_id ASC) AS BIGINT) AS rank, store_id, CAST(respondents AS BIGINT) AS respondents, score FROM e
  UNION ALL
  SELECT 'bottom', CAST(ROW_NUMBER() OVER (ORDER BY score ASC, store_id ASC) AS BIGINT), store_id, CAST(respondents AS BIGINT), score FROM e
) AS r
WHERE rank <= 10

-- Store-months where consolidated and cleaned counts differ (DuckDB).
WITH l AS (
  SELECT store_id, month,
    count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS p,
    count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS n,
    count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS d
  FROM nps_consolidated GROUP BY store_id, month
), r AS (
  SELECT store_id, CAST(date_trunc('month', ref_date) AS DATE) AS month,
    count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS p,
    count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS n,
    count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS d
  FROM clean_store_responses GROUP BY 1, 2
)
SELECT COALESCE(l.store_id, r.store_id) AS store_id, COALESCE(l.month, r.month) AS month,
  CAST(l.p AS BIGINT) AS left_promoters, CAST(l.n AS BIGINT) AS left_neutrals, CAST(l.d AS BIGINT) AS left_detractors,
  CAST(r.p AS BIGINT) AS right_promoters, CAST(r.n AS BIGINT) AS right_neutrals, CAST(r.d AS BIGINT) AS right_detractors
FROM l FULL OUTER JOIN r ON l.store_id IS NOT DISTINCT FROM r.store_id AND l.month IS NOT DISTINCT FROM r.month
WHERE l.p IS NULL OR r.p IS NULL OR l.p <> r.p OR l.n <> r.n OR l.d <> r.d

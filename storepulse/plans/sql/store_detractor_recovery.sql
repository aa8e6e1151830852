-- Per store, the next answer of its detractors (DuckDB).
WITH answers AS (
  SELECT DISTINCT tax_id, date_modified, response_id, classification, store_id
  FROM nps_consolidated
  WHERE tax_id IS NOT NULL AND store_id IS NOT NULL AND classification IN ('promoter', 'neutral', 'detractor')
), pairs AS (
  SELECT tax_id, classification AS from_class, store_id AS from_store,
    lead(classification) OVER (PARTITION BY tax_id ORDER BY date_modified, response_id, classification, store_id) AS to_class
  FROM answers
)
SELECT from_store AS store_id,
  CAST(count(*) AS BIGINT) AS followed_up,
  CAST(count(DISTINCT tax_id) AS BIGINT) AS customers,
  CAST(count(CASE WHEN to_class = 'promoter' THEN 1 END) AS BIGINT) AS recovered,
  CAST(count(CASE WHEN to_class = 'neutral' THEN 1 END) AS BIGINT) AS neutral_next,
  CAST(count(CASE WHEN to_class = 'detractor' THEN 1 END) AS BIGINT) AS detractor_again
FROM pairs
WHERE from_class = 'detractor' AND to_class IS NOT NULL
GROUP BY from_store

-- Ten most frequent reasons of promoters and detractors (DuckDB).
WITH per_reason AS (
  SELECT classification, reason, count(DISTINCT response_id) AS responses
  FROM nps_consolidated WHERE classification IN ('promoter', 'detractor')
  GROUP BY classification, reason
), totals AS (
  SELECT classification, count(DISTINCT response_id) AS total
  FROM nps_consolidated WHERE classification IN ('promoter', 'detractor')
  GROUP BY classification
)
SELECT classification, rank, reason, CAST(responses AS BIGINT) AS responses, round(responses / total * 100, 1) + 0.0 AS share
FROM (
  SELECT p.*, t.total, CAST(ROW_NUMBER() OVER (PARTITION BY p.classification ORDER BY p.responses DESC, p.reason ASC) AS BIGINT) AS rank
  FROM per_reason p JOIN totals t ON p.classification = t.classification
) AS r
WHERE rank <= 10

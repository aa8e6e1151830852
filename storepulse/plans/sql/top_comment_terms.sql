-- Twenty most used comment words per class (DuckDB).
WITH words AS (
  SELECT DISTINCT classification, response_id, unnest(regexp_extract_all(lower(comment), '\p{L}{3,}')) AS term
  FROM nps_consolidated
  WHERE comment IS NOT NULL AND classification IN ('promoter', 'neutral', 'detractor')
), counts AS (
  SELECT classification, term, count(DISTINCT response_id) AS responses FROM words GROUP BY classification, term
)
SELECT classification, rank, term, CAST(responses AS BIGINT) AS responses
FROM (SELECT *, CAST(ROW_NUMBER() OVER (PARTITION BY classification ORDER BY responses DESC, term ASC) AS BIGINT) AS rank FROM counts) AS r
WHERE rank <= 20

-- Per respondent answer history (DuckDB).
SELECT tax_id,
  CAST(count(DISTINCT response_id) AS BIGINT) AS answers,
  min(date_modified) AS first_date, max(date_modified) AS last_date,
  CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors,
  arg_max(CASE WHEN classification IN ('promoter', 'neutral', 'detractor') THEN classification END,
    CASE WHEN classification IN ('promoter', 'neutral', 'detractor') THEN (date_modified, response_id, classification) END) AS last_class
FROM nps_consolidated
WHERE tax_id IS NOT NULL
GROUP BY tax_id

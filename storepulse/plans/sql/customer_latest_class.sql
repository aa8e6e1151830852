-- Each respondent's class on their latest reporting date (DuckDB).
SELECT tax_id, classification, date_modified AS last_date, response_id AS last_response_id
FROM nps_consolidated
WHERE tax_id IS NOT NULL AND classification IN ('promoter', 'neutral', 'detractor')
QUALIFY ROW_NUMBER() OVER (
  PARTITION BY tax_id ORDER BY date_modified DESC, response_id DESC, classification DESC) = 1

-- Why cleaned answers do or do not find a profile (DuckDB).
SELECT category, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT response_id) AS BIGINT) AS answers
FROM (
  SELECT response_id,
    CASE WHEN customer_ref IS NULL THEN 'no_customer_ref'
         WHEN customer_ref > 99999999999 THEN 'id_truncated'
         WHEN customer_tax_id IN (SELECT tax_id FROM current_profiles WHERE tax_id IS NOT NULL) THEN 'matched'
         ELSE 'no_profile' END AS category
  FROM clean_responses_with_ref
) AS x
GROUP BY category

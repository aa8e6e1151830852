-- Legacy labels mapped to several outcomes for one class (DuckDB).
WITH m AS (
  SELECT DISTINCT * FROM reason_mapping WHERE channel = 'Physical Store'
)
SELECT upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(old_reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS old_reason_norm, lower(base_classification) AS classification,
  CAST(count(DISTINCT (new_reason, score_band, reason_group)) AS BIGINT) AS variants,
  list_sort(list_distinct(list(new_reason))) AS new_reasons
FROM m GROUP BY 1, 2
HAVING count(DISTINCT (new_reason, score_band, reason_group)) > 1

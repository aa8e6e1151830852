-- Reason texts no mapping tier matches (DuckDB).
WITH m AS (
  SELECT lower(base_classification) AS cls, upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(old_reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS old_n,
    regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(old_reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[/,()]', '', 'g') AS old_p, upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(new_reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS new_n
  FROM reason_mapping WHERE channel = 'Physical Store'
), c AS (
  SELECT *, upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS r_n, regexp_replace(upper(regexp_replace(regexp_replace(regexp_replace(regexp_replace(reason, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'), '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'), '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[/,()]', '', 'g') AS r_p
  FROM clean_store_responses WHERE reason IS NOT NULL
)
SELECT r_n AS reason_norm, classification, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT response_id) AS BIGINT) AS answers, min(ref_date) AS first_date, max(ref_date) AS last_date
FROM c
WHERE NOT EXISTS (SELECT 1 FROM m WHERE m.cls = c.classification AND (m.old_n = c.r_n OR m.old_p = c.r_p OR m.new_n = c.r_n))
GROUP BY 1, 2

-- Every distinct reason label with its normalized, punctuation-free and
-- sentence-case forms (DuckDB).
SELECT
  raw,
  upper(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(raw, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'),
      '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
    '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS normalized,
  regexp_replace(upper(regexp_replace(
    regexp_replace(regexp_replace(regexp_replace(raw, '[\x{FE0F}\x{200B}\x{200D}\x{2060}]', '', 'g'), '[ \t\n\r\f]+', ' ', 'g'),
      '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+', '', 'g'),
    '[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')), '[/,()]', '', 'g') AS no_punct,
  upper(substr(raw, 1, 1)) || lower(substr(raw, 2)) AS sentence_case
FROM (
  SELECT reason AS raw FROM nps_responses
  UNION SELECT old_reason FROM reason_mapping
  UNION SELECT new_reason FROM reason_mapping
) AS texts
WHERE raw IS NOT NULL

-- Rows failing each data-quality rule (DuckDB).
WITH t AS (SELECT count(*) AS n FROM nps_responses),
rules AS (
  SELECT 'repeated_row' AS rule, (SELECT count(*) FROM nps_responses) - (SELECT count(*) FROM (SELECT DISTINCT * FROM nps_responses) AS d) AS failing
  UNION ALL SELECT 'null_external_id', count(CASE WHEN external_id IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'null_reason', count(CASE WHEN reason IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'null_classification', count(CASE WHEN classification IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'nonstandard_classification', count(CASE WHEN classification IS NOT NULL AND classification NOT IN ('detractor', 'neutral', 'promoter') THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'null_score', count(CASE WHEN score IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'score_out_of_range', count(CASE WHEN score IS NOT NULL AND (score < 0 OR score > 10) THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'score_class_disagree', count(CASE WHEN score IS NOT NULL AND (
      (classification = 'detractor' AND NOT score BETWEEN 0 AND 6) OR (classification = 'neutral' AND NOT score BETWEEN 7 AND 8)
      OR (classification = 'promoter' AND NOT score BETWEEN 9 AND 10)) THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'null_answer_time', count(CASE WHEN survey_answered_at IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'answer_before_order', count(CASE WHEN survey_answered_at < order_created_at THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'unparseable_store_ref', count(CASE WHEN store_ref IS NOT NULL AND NOT (lower(regexp_replace(store_ref, '^[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\x{0009}-\x{000D}\x{0020}\x{0085}\x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) IN ('delivery', 'market_research', 'last_purchase_store', 'physical')) AND TRY_CAST(regexp_extract(replace(store_ref, '+', ' '), '^[ \t\n\r\f]*L?([0-9]+)', 1) AS BIGINT) IS NULL THEN 1 END) FROM nps_responses
  UNION ALL SELECT 'received_late', count(CASE WHEN received_at > survey_answered_at + INTERVAL 24 HOUR THEN 1 END) FROM nps_responses
)
SELECT rule, CAST(failing AS BIGINT) AS failing_rows, CAST(failing AS DOUBLE) / NULLIF(n, 0) AS share FROM rules, t

-- Three-tier reason standardization (DuckDB): every tier's matches are
-- listed, and each answer keeps the matches of its lowest matching tier.
WITH sheet AS (
  SELECT r.new_reason, r.score_band, r.reason_group, lower(r.base_classification) AS cls,
    o.normalized AS old_n, o.no_punct AS old_p, n.normalized AS new_n
  FROM reason_mapping r
  LEFT JOIN normalize_reason_text o ON o.raw = r.old_reason
  LEFT JOIN normalize_reason_text n ON n.raw = r.new_reason
  WHERE r.channel = 'Physical Store'
), answers AS (
  SELECT s.*, t.normalized AS r_n, t.no_punct AS r_p, ROW_NUMBER() OVER () AS row_key
  FROM clean_store_responses s
  LEFT JOIN normalize_reason_text t ON t.raw = s.reason
), hits AS (
  SELECT a.row_key, 1 AS tier, s.new_reason, s.score_band, s.reason_group
  FROM answers a JOIN sheet s ON s.cls = a.classification AND s.old_n = a.r_n
  UNION ALL
  SELECT a.row_key, 2, s.new_reason, s.score_band, s.reason_group
  FROM answers a JOIN sheet s ON s.cls = a.classification AND s.old_p = a.r_p
  UNION ALL
  SELECT a.row_key, 3, s.new_reason, s.score_band, s.reason_group
  FROM answers a JOIN sheet s ON s.cls = a.classification AND s.new_n = a.r_n
), first_tier AS (
  SELECT row_key, min(tier) AS tier FROM hits GROUP BY row_key
), chosen AS (
  SELECT h.* FROM hits h JOIN first_tier f ON f.row_key = h.row_key AND f.tier = h.tier
), labelled AS (
  SELECT a.*, c.tier, c.new_reason, c.score_band, c.reason_group,
    COALESCE(c.new_reason, a.reason, 'No response') AS label
  FROM answers a LEFT JOIN chosen c ON c.row_key = a.row_key
)
SELECT DISTINCT
  response_id, ref_date, order_date_raw, order_code,
  upper(substr(label, 1, 1)) || lower(substr(label, 2)) AS reason,
  COALESCE(score_band, CASE classification WHEN 'detractor' THEN '0-6' WHEN 'neutral' THEN '7-8' WHEN 'promoter' THEN '9-10' END) AS reason_score_band,
  reason_group,
  CAST(tier AS BIGINT) AS match_tier,
  classification, comment, score, store_id, customer_tax_id
FROM labelled

-- The 32-column consolidated response table (DuckDB), run at
-- 2026-10-15 15:00 UTC (12:00 in Sao Paulo).
WITH prof AS (
  SELECT DISTINCT tax_id, customer_gender, 2026 - year(customer_birth_date) AS age
  FROM current_profiles
), ord AS (
  SELECT DISTINCT order_id, order_datetime FROM order_lookup
), base AS (
  SELECT DISTINCT
    m.response_id,
    m.ref_date AS date_modified,
    CAST(date_trunc('month', m.ref_date) AS DATE) AS month,
    m.store_id,
    ds.store_name, ds.region_id, ds.district_name, ds.state, ds.store_type,
    m.reason, m.reason_score_band, m.reason_group,
    m.classification, m.comment, m.score,
    p.tax_id, p.customer_gender,
    CASE WHEN p.age BETWEEN 0 AND 24 THEN '18-24' WHEN p.age BETWEEN 25 AND 34 THEN '25-34'
         WHEN p.age BETWEEN 35 AND 44 THEN '35-44' WHEN p.age BETWEEN 45 AND 54 THEN '45-54'
         WHEN p.age BETWEEN 55 AND 64 THEN '55-64' WHEN p.age > 64 THEN '65+' ELSE 'N/A' END AS age_band,
    CAST(p.age AS VARCHAR) AS age,
    CAST(o.order_datetime AS DATE) AS order_date,
    o.order_datetime AS order_datetime_raw,
    CAST(o.order_datetime AS DATE) AS order_date_converted,
    o.order_id,
    CAST(CASE WHEN m.classification = 'detractor' THEN 1 ELSE 0 END AS BIGINT) AS detractors,
    CAST(CASE WHEN m.classification = 'neutral' THEN 1 ELSE 0 END AS BIGINT) AS neutrals,
    CAST(CASE WHEN m.classification = 'promoter' THEN 1 ELSE 0 END AS BIGINT) AS promoters
  FROM map_response_reasons m
  LEFT JOIN prof p ON m.customer_tax_id = p.tax_id
  LEFT JOIN ord o ON m.order_code = o.order_id
  LEFT JOIN dim_store ds ON m.store_id = ds.store_id
  WHERE m.ref_date BETWEEN DATE '2025-01-01' AND DATE '2026-12-31'
)
SELECT
  b.*,
  round(CAST(b.promoters - b.detractors AS DOUBLE) / NULLIF(b.promoters + b.neutrals + b.detractors, 0) * 100, 0) + 0.0 AS store_nps,
  CASE WHEN CAST(b.promoters - b.detractors AS DOUBLE) / NULLIF(b.promoters + b.neutrals + b.detractors, 0) * 100 < 0 THEN 'Critical'
       WHEN CAST(b.promoters - b.detractors AS DOUBLE) / NULLIF(b.promoters + b.neutrals + b.detractors, 0) * 100 <= 50 THEN 'Quality'
       ELSE 'Excellence' END AS nps_band,
  CAST(CASE WHEN CAST(b.promoters - b.detractors AS DOUBLE) / NULLIF(b.promoters + b.neutrals + b.detractors, 0) * 100 < 0 THEN 1
       WHEN CAST(b.promoters - b.detractors AS DOUBLE) / NULLIF(b.promoters + b.neutrals + b.detractors, 0) * 100 <= 50 THEN 2
       ELSE 3 END AS BIGINT) AS nps_band_order,
  s.avg_ticket,
  s.spending,
  TIMESTAMP '2026-10-15 12:00:00' AS refreshed_at
FROM base b
LEFT JOIN customer_trailing_spend s ON b.tax_id = s.tax_id

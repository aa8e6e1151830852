-- Zero-filled daily grid per age band plus ALL (DuckDB).
WITH days AS (
  SELECT CAST(d AS DATE) AS ref_date FROM generate_series(TIMESTAMP '2025-01-01', TIMESTAMP '2026-12-31', INTERVAL 1 DAY) AS g(d)
), bands AS (
  SELECT unnest(['18-24', '25-34', '35-44', '45-54', '55-64', '65+', 'N/A', 'ALL']) AS age_band
), counts AS (
  SELECT g.ref_date, g.age_band,
    CAST(count(DISTINCT CASE WHEN c.classification = 'promoter' THEN c.response_id END) AS BIGINT) AS promoters,
    CAST(count(DISTINCT CASE WHEN c.classification = 'neutral' THEN c.response_id END) AS BIGINT) AS neutrals,
    CAST(count(DISTINCT CASE WHEN c.classification = 'detractor' THEN c.response_id END) AS BIGINT) AS detractors
  FROM (SELECT * FROM days, bands) AS g
  LEFT JOIN nps_consolidated c ON c.date_modified = g.ref_date AND (g.age_band = 'ALL' OR c.age_band = g.age_band)
  GROUP BY g.ref_date, g.age_band
)
SELECT ref_date, age_band, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps FROM counts

-- Year-to-date NPS at each month (DuckDB).
WITH months AS (SELECT DISTINCT month FROM nps_consolidated)
SELECT month, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps
FROM (
  SELECT m.month,
    CAST(count(DISTINCT CASE WHEN c.classification = 'promoter' THEN c.response_id END) AS BIGINT) AS promoters,
    CAST(count(DISTINCT CASE WHEN c.classification = 'neutral' THEN c.response_id END) AS BIGINT) AS neutrals,
    CAST(count(DISTINCT CASE WHEN c.classification = 'detractor' THEN c.response_id END) AS BIGINT) AS detractors
  FROM months m JOIN nps_consolidated c ON year(c.month) = year(m.month) AND c.month <= m.month
  GROUP BY m.month
) AS x

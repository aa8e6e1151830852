-- Monthly NPS counts per reason group (DuckDB).
SELECT month, reason_group, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps
FROM (SELECT month, reason_group, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated GROUP BY month, reason_group) AS c

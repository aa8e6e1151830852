-- NPS by gender and age band (DuckDB).
SELECT customer_gender, age_band, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps, CASE WHEN CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 IS NULL THEN NULL WHEN CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 < 0 THEN 'Critical' WHEN CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100 <= 50 THEN 'Quality' ELSE 'Excellence' END AS nps_band
FROM (SELECT customer_gender, age_band, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors FROM nps_consolidated GROUP BY customer_gender, age_band) AS c

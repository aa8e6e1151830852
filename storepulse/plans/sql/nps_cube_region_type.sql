-- NPS for every region and store-type combination with subtotals (DuckDB).
SELECT region_all, type_all, region_id, store_type, promoters, neutrals, detractors, round(CAST(promoters - detractors AS DOUBLE) / NULLIF(promoters + neutrals + detractors, 0) * 100, 0) + 0.0 AS nps
FROM (
  SELECT GROUPING(region_id) = 1 AS region_all, GROUPING(store_type) = 1 AS type_all,
    region_id, store_type, CAST(count(DISTINCT CASE WHEN classification = 'promoter' THEN response_id END) AS BIGINT) AS promoters, CAST(count(DISTINCT CASE WHEN classification = 'neutral' THEN response_id END) AS BIGINT) AS neutrals, CAST(count(DISTINCT CASE WHEN classification = 'detractor' THEN response_id END) AS BIGINT) AS detractors
  FROM nps_consolidated
  GROUP BY CUBE (region_id, store_type)
) AS c

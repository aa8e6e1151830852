-- Stores with no answer in 2026-07-01..2026-09-30 (DuckDB).
SELECT store_id, CAST(count(*) AS BIGINT) AS dim_rows
FROM dim_store d
WHERE NOT EXISTS (
  SELECT 1 FROM nps_consolidated c
  WHERE c.store_id = d.store_id AND c.date_modified BETWEEN DATE '2026-07-01' AND DATE '2026-09-30')
GROUP BY store_id

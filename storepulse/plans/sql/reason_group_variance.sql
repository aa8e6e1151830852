-- Month-over-month NPS change per reason group (DuckDB).
SELECT a.reason_group, a.month, a.nps, b.nps AS prev_nps, a.nps - b.nps AS variance
FROM nps_by_reason_group_month a
LEFT JOIN nps_by_reason_group_month b
  ON b.reason_group IS NOT DISTINCT FROM a.reason_group AND b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE)

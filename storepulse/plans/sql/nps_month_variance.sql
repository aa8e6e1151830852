-- Month-over-month NPS change, gaps not bridged (DuckDB).
SELECT t.month, t.nps, p.nps AS prev_nps, t.nps - p.nps AS variance
FROM nps_monthly_trend t
LEFT JOIN nps_monthly_trend p ON p.month = CAST(t.month - INTERVAL 1 MONTH AS DATE)

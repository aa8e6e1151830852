-- Arrivals and delays per arrival day (DuckDB).
WITH d AS (SELECT DISTINCT * FROM nps_responses)
SELECT r.day, r.rows, x.distinct_rows, x.late_rows, r.max_delay_hours
FROM (
  SELECT CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
    max(CAST(epoch_us(received_at) - epoch_us(survey_answered_at) AS DOUBLE)) / 3600000000.0 AS max_delay_hours
  FROM nps_responses GROUP BY 1
) AS r
JOIN (
  SELECT CAST(received_at AS DATE) AS day, CAST(count(*) AS BIGINT) AS distinct_rows,
    CAST(count(CASE WHEN received_at > survey_answered_at + INTERVAL 24 HOUR THEN 1 END) AS BIGINT) AS late_rows
  FROM d GROUP BY 1
) AS x ON r.day IS NOT DISTINCT FROM x.day

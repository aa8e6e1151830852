-- Responses spread over several consolidated rows (DuckDB).
SELECT response_id, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(DISTINCT row(reason)) AS BIGINT) AS reasons,
  CAST(count(DISTINCT row(order_datetime_raw)) AS BIGINT) AS order_times,
  CAST(count(DISTINCT row(store_name)) AS BIGINT) AS store_names,
  CAST(count(DISTINCT row(customer_gender, age)) AS BIGINT) AS profiles
FROM nps_consolidated
GROUP BY response_id
HAVING count(*) >= 2

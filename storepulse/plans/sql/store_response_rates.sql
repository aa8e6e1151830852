WITH sold AS (
  SELECT order_id, CAST(DATE_TRUNC('month', MIN(order_date)) AS DATE) AS month, SUM(order_line_total_value) AS value,
         order_id IN (SELECT order_code FROM clean_store_responses WHERE order_code IS NOT NULL) AS has_answer
  FROM sales_transactions GROUP BY order_id
), sellers AS (
  SELECT DISTINCT CAST(order_number AS VARCHAR) AS order_id, store_id FROM order_stores WHERE store_id IS NOT NULL
)
SELECT store_id, month, COUNT(*) AS orders, SUM(value) AS spending, COUNT(*) FILTER (WHERE has_answer) AS answered,
       COUNT(*) FILTER (WHERE has_answer) / COUNT(*) AS response_rate
FROM sold LEFT JOIN sellers USING (order_id) GROUP BY store_id, month

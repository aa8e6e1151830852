-- Trailing distinct orders per classified respondent (DuckDB).
SELECT c.tax_id, c.classification, CAST(COUNT(DISTINCT t.order_id) AS BIGINT) AS order_count
FROM customer_latest_class c
LEFT JOIN sales_transactions t
  ON c.tax_id = COALESCE(t.customer_cpf, t.customer_cnpj, t.exclusive_physical.customer_cpf_ame, t.exclusive_physical.employee_cpf)
  AND CAST(t.order_date AS DATE) >= DATE '2025-10-15'
  AND t.order_line_total_value IS NOT NULL
GROUP BY c.tax_id, c.classification

-- Trailing 12-month spend per tax id, as of 2026-10-15 (DuckDB).
SELECT
  COALESCE(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame, exclusive_physical.employee_cpf) AS tax_id,
  CAST(SUM(order_line_total_value) AS DOUBLE) / COUNT(DISTINCT order_id) AS avg_ticket,
  CAST(SUM(order_line_total_value) AS DECIMAL(28, 2)) AS spending
FROM sales_transactions
WHERE order_line_total_value IS NOT NULL
  AND CAST(order_date AS DATE) >= DATE '2025-10-15'
GROUP BY 1

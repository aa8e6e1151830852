-- Orders with times, tax id and every linked account id (DuckDB).
WITH lines AS (
  SELECT order_date, order_id,
    COALESCE(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame, exclusive_physical.employee_cpf) AS tax_id
  FROM sales_transactions
), pairs AS (
  SELECT DISTINCT
    COALESCE(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame, exclusive_physical.employee_cpf) AS tax_id,
    customer_id
  FROM sales_transactions
)
SELECT DISTINCT
  l.order_date AS order_datetime,
  l.order_id,
  l.order_date AS order_date_raw,
  CAST(p.customer_id AS VARCHAR) AS customer_id,
  l.tax_id
FROM lines l
LEFT JOIN pairs p ON l.tax_id = p.tax_id

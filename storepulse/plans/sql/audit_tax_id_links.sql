-- Tax ids linked to several account ids (DuckDB).
SELECT tax_id, CAST(count(DISTINCT customer_id) AS BIGINT) AS customer_ids, CAST(count(*) AS BIGINT) AS lines,
  CAST(count(DISTINCT order_id) AS BIGINT) AS orders
FROM (SELECT COALESCE(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame, exclusive_physical.employee_cpf) AS tax_id,
        customer_id, order_id FROM sales_transactions) AS t
WHERE tax_id IS NOT NULL
GROUP BY tax_id
HAVING count(DISTINCT customer_id) >= 2

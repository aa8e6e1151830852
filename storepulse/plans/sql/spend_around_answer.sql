-- Every order line of a customer is compared with every answer.
WITH lines AS (
  SELECT COALESCE(customer_cpf, customer_cnpj, exclusive_physical.customer_cpf_ame, exclusive_physical.employee_cpf) AS payer,
         CAST(order_date AS DATE) AS day, order_line_total_value AS value
  FROM sales_transactions WHERE order_line_total_value IS NOT NULL
), answers AS (
  SELECT DISTINCT response_id, tax_id, date_modified, classification FROM nps_consolidated
  WHERE tax_id IS NOT NULL AND classification IN ('promoter', 'neutral', 'detractor')
    AND date_modified BETWEEN DATE '2025-01-01' AND DATE '2026-07-02'
), sums AS (
  SELECT a.*,
    (SELECT SUM(value) FROM lines WHERE payer = a.tax_id AND day BETWEEN a.date_modified - 90 AND a.date_modified - 1) AS spent_before,
    (SELECT SUM(value) FROM lines WHERE payer = a.tax_id AND day BETWEEN a.date_modified + 1 AND a.date_modified + 90) AS spent_after
  FROM answers a
)
SELECT classification, COUNT(*) AS answers, COALESCE(SUM(spent_before), 0) AS spending_before, COALESCE(SUM(spent_after), 0) AS spending_after,
       COUNT(spent_before) AS active_before, COUNT(*) FILTER (WHERE spent_before IS NOT NULL AND spent_after IS NOT NULL) AS retained
FROM sums GROUP BY classification

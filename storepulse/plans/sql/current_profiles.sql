-- Current profile per tax id and brand (DuckDB): the latest record per
-- personal id, kept where it holds the brand's latest modification.
WITH records AS (
  SELECT DISTINCT * FROM customer_profile
), latest_per_person AS (
  SELECT max_by(
      {'brand': brand, 'customer_id': customer_id, 'customer_cpf': customer_cpf, 'customer_cnpj': customer_cnpj,
       'customer_gender': customer_gender, 'customer_birth_date': customer_birth_date,
       'customer_last_modification': customer_last_modification},
      (COALESCE(customer_last_modification, customer_registration_date) IS NOT NULL,
       COALESCE(customer_last_modification, customer_registration_date),
       customer_id IS NOT NULL, customer_id, brand IS NOT NULL, brand, customer_id IS NOT NULL, customer_id,
       customer_cpf IS NOT NULL, customer_cpf, customer_cnpj IS NOT NULL, customer_cnpj,
       customer_gender IS NOT NULL, customer_gender, customer_birth_date IS NOT NULL, customer_birth_date,
       customer_last_modification IS NOT NULL, customer_last_modification,
       customer_registration_date IS NOT NULL, customer_registration_date)) AS r
  FROM records
  GROUP BY customer_cpf
), kept AS (
  SELECT r.*, COALESCE(r.customer_cnpj, r.customer_cpf) AS tax_id FROM latest_per_person
), ranked AS (
  SELECT *, max(customer_last_modification) OVER (PARTITION BY brand, tax_id) AS brand_latest FROM kept
)
SELECT tax_id, customer_gender, customer_birth_date, customer_id
FROM ranked
WHERE brand IS NOT NULL AND tax_id IS NOT NULL AND customer_last_modification = brand_latest

WITH versions AS (
  SELECT COALESCE(customer_cnpj, customer_cpf) AS owner, COALESCE(customer_last_modification, customer_registration_date) AS written, *
  FROM customer_profile
), candidates AS (
  SELECT a.response_id, a.ref_date, a.customer_tax_id, a.classification, v.customer_gender, v.customer_birth_date, v.written,
         ROW_NUMBER() OVER (
           PARTITION BY a.response_id, a.ref_date, a.customer_tax_id, a.classification
           ORDER BY v.written DESC NULLS LAST, v.customer_id DESC NULLS LAST, v.customer_gender NULLS LAST, v.customer_birth_date NULLS LAST
         ) AS place
  FROM (SELECT DISTINCT response_id, ref_date, customer_tax_id, classification FROM clean_store_responses) a
  LEFT JOIN versions v ON v.owner = a.customer_tax_id AND CAST(v.written AS DATE) <= a.ref_date
), aged AS (
  SELECT *, YEAR(ref_date) - YEAR(customer_birth_date) AS age FROM candidates WHERE place = 1
)
SELECT response_id, ref_date, customer_tax_id, classification, customer_gender,
       CASE WHEN age BETWEEN 0 AND 24 THEN '18-24' WHEN age BETWEEN 25 AND 64 THEN FORMAT('{}-{}', (age - 5) // 10 * 10 + 5, (age - 5) // 10 * 10 + 14)
            WHEN age > 64 THEN '65+' ELSE 'N/A' END AS age_band,
       CAST(written AS DATE) AS profile_date
FROM aged

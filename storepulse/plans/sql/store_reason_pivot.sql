-- Detractor answers per store by reason group (DuckDB).
SELECT store_id,
  CAST(count(DISTINCT response_id) AS BIGINT) AS detractors,
  CAST(count(DISTINCT CASE WHEN reason_group = 'Operação' THEN response_id END) AS BIGINT) AS operacao,
  CAST(count(DISTINCT CASE WHEN reason_group = 'Pessoas' THEN response_id END) AS BIGINT) AS pessoas,
  CAST(count(DISTINCT CASE WHEN reason_group = 'Comercial' THEN response_id END) AS BIGINT) AS comercial,
  CAST(count(DISTINCT CASE WHEN reason_group = 'Infraestrutura' THEN response_id END) AS BIGINT) AS infraestrutura,
  CAST(count(DISTINCT CASE WHEN reason_group IS NULL OR reason_group NOT IN ('Operação', 'Pessoas', 'Comercial', 'Infraestrutura')
    THEN response_id END) AS BIGINT) AS other
FROM nps_consolidated
WHERE store_id IS NOT NULL AND classification = 'detractor'
GROUP BY store_id

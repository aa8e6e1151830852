WITH sellers AS (
  SELECT DISTINCT CAST(order_number AS VARCHAR) AS order_code, store_id AS seller
  FROM order_stores WHERE store_id IN (SELECT store_id FROM dim_store)
), judged AS (
  SELECT a.response_id, a.order_code, a.store_id AS stated_store_id, COALESCE(a.store_id IN (SELECT store_id FROM dim_store), FALSE) AS known,
         COUNT(s.seller) AS sellers, MIN(s.seller) AS seller, COALESCE(BOOL_OR(s.seller = a.store_id), FALSE) AS sold_it
  FROM (SELECT DISTINCT response_id, order_code, store_id FROM clean_store_responses) a LEFT JOIN sellers s ON s.order_code = a.order_code
  GROUP BY a.response_id, a.order_code, a.store_id
)
SELECT response_id, order_code, stated_store_id,
       CASE WHEN known THEN stated_store_id WHEN sellers = 1 THEN seller END AS store_id,
       CASE WHEN known THEN 'reference' WHEN sellers = 1 THEN 'order' END AS source,
       known AND sellers > 0 AND NOT sold_it AS contradicted
FROM judged

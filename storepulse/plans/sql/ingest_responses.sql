-- Distinct valid answer rows (DuckDB).
SELECT DISTINCT * FROM nps_responses
WHERE id IS NOT NULL AND received_at IS NOT NULL AND (score IS NULL OR score BETWEEN 0 AND 10)

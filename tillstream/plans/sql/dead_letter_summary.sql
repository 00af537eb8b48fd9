SELECT 'PersistentError' AS error_type, error_message, count(*) AS records
FROM routed WHERE error_message IS NOT NULL GROUP BY error_message

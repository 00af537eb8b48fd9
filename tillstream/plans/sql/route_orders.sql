SELECT "partition", "offset",
       CASE WHEN error_message IS NULL THEN 'processed' ELSE 'dead_letter' END AS outcome, error_message
FROM routed

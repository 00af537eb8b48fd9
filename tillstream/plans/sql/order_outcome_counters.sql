SELECT count(*) AS produced,
       count(*) FILTER (WHERE error_message IS NULL) AS processed,
       count(*) FILTER (WHERE error_message IS NOT NULL) AS dead_lettered,
       count(*) FILTER (WHERE error_message = 'Undecodable payload') AS undecodable
FROM routed

SELECT group_id, topic, lag,
       CASE WHEN lag < 100 THEN 'OK' WHEN lag < 1000 THEN 'WARN' ELSE 'CRITICAL' END AS status
FROM (SELECT group_id, topic, sum(high_offset - committed_offset)::BIGINT AS lag FROM lags GROUP BY group_id, topic)

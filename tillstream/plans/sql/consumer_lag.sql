SELECT group_id, topic, sum(high_offset - committed_offset)::BIGINT AS lag FROM lags GROUP BY group_id, topic

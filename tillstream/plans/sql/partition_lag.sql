SELECT group_id, topic, "partition", high_offset, committed_offset, high_offset - committed_offset AS lag FROM lags

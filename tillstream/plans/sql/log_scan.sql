SELECT key, value, topic, "partition", "offset", "timestamp" FROM recs

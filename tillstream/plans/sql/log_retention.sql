SELECT key, value, topic, "partition", "offset", "timestamp" FROM recs
WHERE "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' - INTERVAL 7 DAY

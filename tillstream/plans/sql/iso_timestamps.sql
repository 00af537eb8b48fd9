SELECT "partition", "offset", strftime(("timestamp" AT TIME ZONE 'UTC'), '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text FROM recs

SELECT topic, "partition", min("offset") AS low_offset, max("offset") + 1 AS high_offset FROM order_log GROUP BY topic, "partition"

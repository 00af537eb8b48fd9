SELECT "partition", "offset", order_id, user_id, item, amount, category, created_at, source, key_text, "timestamp"
FROM orders WHERE decoded

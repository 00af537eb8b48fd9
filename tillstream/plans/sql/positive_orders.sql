SELECT "partition", "offset", user_id, customer_name, customer_tier, amount_after_discount, "timestamp" FROM positive

SELECT "partition", "offset", user_id, customer_name, customer_tier FROM looked_up

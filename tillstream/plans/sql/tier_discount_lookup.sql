SELECT "partition", "offset", customer_tier, discount FROM processed

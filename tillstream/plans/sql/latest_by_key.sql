SELECT user_id, name, tier, email, "partition", "offset", "timestamp" FROM profiles

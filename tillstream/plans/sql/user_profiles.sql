SELECT user_id, name, tier, coalesce(email, lower(name) || '@example.com') AS email FROM profiles

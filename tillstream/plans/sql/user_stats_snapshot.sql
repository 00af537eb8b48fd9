SELECT user_id, customer_name, customer_tier, count(*) AS total_orders,
       sum(amount_after_discount::DECIMAL(38, 2))::DOUBLE AS lifetime_spend
FROM processed GROUP BY user_id, customer_name, customer_tier
ORDER BY user_id ASC NULLS FIRST, customer_name ASC NULLS FIRST, customer_tier ASC NULLS FIRST LIMIT 5

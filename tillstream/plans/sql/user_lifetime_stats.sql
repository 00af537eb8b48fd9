SELECT user_id, customer_name, customer_tier, count(*) AS total_orders,
       sum(amount_after_discount::DECIMAL(38, 2))::DOUBLE AS lifetime_spend,
       sum(amount_after_discount::DECIMAL(38, 2))::DOUBLE / count(*) AS avg_order_value,
       max(amount_after_discount) AS largest_order
FROM processed GROUP BY user_id, customer_name, customer_tier

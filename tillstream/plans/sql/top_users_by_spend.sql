SELECT row_number() OVER (ORDER BY lifetime_spend DESC, user_id ASC NULLS FIRST, customer_name ASC NULLS FIRST,
                                   customer_tier ASC NULLS FIRST)::INTEGER AS rank,
       user_id, customer_name, customer_tier, total_orders, lifetime_spend
FROM (SELECT user_id, customer_name, customer_tier, count(*) AS total_orders,
             sum(amount_after_discount::DECIMAL(38, 2))::DOUBLE AS lifetime_spend
      FROM processed GROUP BY user_id, customer_name, customer_tier)
ORDER BY rank LIMIT 5

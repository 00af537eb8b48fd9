SELECT "partition", "offset", user_id, amount_after_discount,
       sum(amount_after_discount::DECIMAL(38, 2)) OVER (PARTITION BY user_id ORDER BY "offset", "partition"
                                                        ROWS UNBOUNDED PRECEDING)::DOUBLE AS running_spend
FROM positive

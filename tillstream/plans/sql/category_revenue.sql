SELECT category, count(*) AS orders, sum(amount_after_discount::DECIMAL(38, 2))::DOUBLE AS revenue, window_start, window_end
FROM (SELECT *, t_ms - t_ms % 60000 AS window_start, t_ms - t_ms % 60000 + 60000 AS window_end,
             max(t_ms) OVER (PARTITION BY "partition" ORDER BY "offset"
                             ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_ms
      FROM processed)
WHERE NOT coalesce(prior_ms >= window_end + 86400000, false)
GROUP BY category, window_start, window_end

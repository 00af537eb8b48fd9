SELECT coalesce(sum(kept), 0)::BIGINT AS dlq_depth
FROM (SELECT "partition", count(*) FILTER (WHERE "offset" >= first_kept) AS kept
      FROM (SELECT "partition", "offset",
                   min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' - INTERVAL 7 DAY THEN "offset" END)
                       OVER (PARTITION BY "partition") AS first_kept
            FROM routed WHERE error_message IS NOT NULL)
      GROUP BY "partition")

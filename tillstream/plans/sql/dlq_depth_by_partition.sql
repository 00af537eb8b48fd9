SELECT "partition", first_retained_offset,
       count(*) FILTER (WHERE "offset" >= first_retained_offset) AS retained, count(*) AS dead_letters
FROM (SELECT "partition", "offset",
             min(CASE WHEN "timestamp" >= TIMESTAMPTZ '2025-03-17 00:00:00+00' - INTERVAL 7 DAY THEN "offset" END)
                 OVER (PARTITION BY "partition") AS first_retained_offset
      FROM routed WHERE error_message IS NOT NULL)
GROUP BY "partition", first_retained_offset

SELECT event_id, value, CASE WHEN value IS NULL THEN NULL WHEN isnan(value) OR isinf(value) THEN value
                             ELSE printf('%.2f', value)::DOUBLE END AS rounded
FROM events

-- Shared steps of the order pipeline in plain SQL: distinct records, decoded orders, routing,
-- current profiles and processed orders.  Each query file continues this WITH clause.
WITH recs AS (
    SELECT DISTINCT key, value, topic, "partition", "offset", "timestamp" FROM order_log
),
parsed AS (
    SELECT *,
           CASE WHEN try(decode(value)) IS NOT NULL AND json_valid(try(decode(value)))
                     AND json_type(try(decode(value))) = 'OBJECT'
                THEN try(decode(value))::JSON END AS js
    FROM recs
),
decoded AS (
    SELECT topic, "partition", "offset", "timestamp", key,
           nullif(try(decode(key)), '') AS key_text,
           coalesce(js IS NOT NULL
                    AND json_type(js, '$.order_id') IN ('UBIGINT', 'BIGINT')
                    AND try_cast(json_extract(js, '$.order_id') AS INTEGER) IS NOT NULL
                    AND json_type(js, '$.user_id') = 'VARCHAR'
                    AND json_type(js, '$.amount') IN ('UBIGINT', 'BIGINT', 'DOUBLE'), false) AS decoded,
           js
    FROM parsed
),
orders AS (
    SELECT topic, "partition", "offset", "timestamp", key, key_text, decoded,
           CASE WHEN decoded THEN json_extract(js, '$.order_id')::INTEGER END AS order_id,
           CASE WHEN decoded THEN json_extract_string(js, '$.user_id') END AS user_id,
           CASE WHEN decoded AND json_type(js, '$.item') = 'VARCHAR' THEN json_extract_string(js, '$.item') END AS item,
           CASE WHEN decoded THEN json_extract(js, '$.amount')::DOUBLE END AS amount,
           CASE WHEN decoded AND json_type(js, '$.category') = 'VARCHAR' THEN json_extract_string(js, '$.category') END AS category,
           CASE WHEN decoded AND json_type(js, '$.created_at') = 'VARCHAR' THEN json_extract_string(js, '$.created_at') END AS created_at,
           CASE WHEN decoded AND json_type(js, '$.source') = 'VARCHAR' THEN json_extract_string(js, '$.source') END AS source
    FROM decoded
),
routed AS (
    SELECT *,
           CASE WHEN NOT decoded THEN 'Undecodable payload'
                WHEN isnan(amount) THEN 'Invalid amount: NaN'
                WHEN amount <= 0 THEN 'Invalid amount: ' || amount::VARCHAR
                WHEN item IS NULL OR item = '' THEN 'Missing item field' END AS error_message
    FROM orders
),
profiles AS (
    SELECT user_id, profile.name AS name, profile.tier AS tier, profile.email AS email,
           "partition", "offset", "timestamp"
    FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "offset" DESC, "partition" DESC) AS rn
          FROM profile_log)
    WHERE rn = 1 AND profile IS NOT NULL
),
looked_up AS (
    SELECT r.*, p.user_id IS NOT NULL AS hit,
           CASE WHEN p.user_id IS NOT NULL THEN p.name ELSE 'UNKNOWN' END AS customer_name,
           CASE WHEN p.user_id IS NOT NULL THEN p.tier ELSE 'UNKNOWN' END AS customer_tier
    FROM routed r LEFT JOIN profiles p ON r.user_id = p.user_id
    WHERE r.error_message IS NULL
),
processed AS (
    SELECT l.*, coalesce(d.discount, 0.0) AS discount,
           printf('%.2f', l.amount * (1 - coalesce(d.discount, 0.0)))::DOUBLE AS amount_after_discount,
           epoch_ms(l."timestamp") AS t_ms
    FROM looked_up l LEFT JOIN tier_discounts d ON d.tier = l.customer_tier
),
positive AS (
    SELECT * FROM processed WHERE amount_after_discount > 0
),
user_windows AS (
    SELECT *, t_ms - t_ms % 60000 AS window_start, t_ms - t_ms % 60000 + 60000 AS window_end,
           max("timestamp") OVER (PARTITION BY user_id ORDER BY "offset", "partition"
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS closed_by,
           max(t_ms) OVER (PARTITION BY user_id) AS user_latest_ms
    FROM positive
),
closed_windows AS (
    SELECT user_id, window_start, window_end, count(*) AS order_count,
           round(sum(amount_after_discount::DECIMAL(38, 2)), 2)::DOUBLE AS total_revenue
    FROM user_windows
    WHERE NOT coalesce(epoch_ms(closed_by) >= window_end, false) AND user_latest_ms >= window_end
    GROUP BY user_id, window_start, window_end
),
lags AS (
    SELECT s.group_id, s.topic, b."partition", b.high_offset,
           CASE WHEN c.committed_offset IS NULL OR c.committed_offset < 0 THEN 0 ELSE c.committed_offset END AS committed_offset
    FROM group_subscriptions s
    JOIN (SELECT topic, "partition", max("offset") + 1 AS high_offset FROM order_log GROUP BY topic, "partition") b
      ON b.topic = s.topic
    LEFT JOIN (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, "partition"
                                                          ORDER BY committed_at DESC, commit_id DESC) AS rn
                              FROM offset_commits) WHERE rn = 1) c
      ON c.group_id = s.group_id AND c.topic = s.topic AND c."partition" = b."partition"
)

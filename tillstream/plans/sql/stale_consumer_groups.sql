SELECT s.group_id, s.topic, c.last_commit_at,
       (epoch_us(TIMESTAMPTZ '2025-03-17 00:00:00+00') - epoch_us(c.last_commit_at)) // 1000000 AS age_seconds
FROM group_subscriptions s
LEFT JOIN (SELECT group_id, topic, max(committed_at) AS last_commit_at FROM offset_commits
           WHERE committed_at <= TIMESTAMPTZ '2025-03-17 00:00:00+00' GROUP BY group_id, topic) c
  ON c.group_id = s.group_id AND c.topic = s.topic
WHERE c.last_commit_at IS NULL
   OR (epoch_us(TIMESTAMPTZ '2025-03-17 00:00:00+00') - epoch_us(c.last_commit_at)) // 1000000 > 3600

SELECT group_id, topic, "partition", committed_offset, committed_at, commit_id, commits
FROM (SELECT *, row_number() OVER w AS rn, count(*) OVER (PARTITION BY group_id, topic, "partition") AS commits
      FROM offset_commits
      WINDOW w AS (PARTITION BY group_id, topic, "partition" ORDER BY committed_at DESC, commit_id DESC))
WHERE rn = 1

WITH RECURSIVE voters AS (
    SELECT * FROM neighbours UNION ALL SELECT user_id, user_id FROM users
), tags(step, user_id, tag) AS (
    SELECT 0, user_id, user_id FROM users
    UNION ALL
    SELECT step + 1, friend_id, first(tag ORDER BY votes DESC, tag)
    FROM (SELECT step, friend_id, tag, count(*) AS votes FROM tags JOIN voters USING (user_id) WHERE step < 10 GROUP BY 1, 2, 3)
    GROUP BY 1, 2
)
SELECT user_id, tag AS community_id, count(*) OVER (PARTITION BY tag) AS community_size FROM tags WHERE step = 10

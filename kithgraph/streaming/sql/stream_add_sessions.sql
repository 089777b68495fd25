WITH marked AS (
    SELECT *, coalesce(event_time > lag(event_time) OVER (PARTITION BY user_id ORDER BY event_time) + INTERVAL 30 MINUTE, true) AS opens
    FROM adds
), numbered AS (
    SELECT *, sum(opens::INT) OVER (PARTITION BY user_id ORDER BY event_time) AS session_no FROM marked
)
SELECT user_id, min(event_time) AS first_at, max(event_time) AS last_at, count(*) AS add_count,
       count(DISTINCT friend_id) AS target_count
FROM numbered GROUP BY user_id, session_no

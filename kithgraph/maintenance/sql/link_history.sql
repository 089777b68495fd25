WITH flips AS (
    SELECT * FROM link_states
    QUALIFY present <> lag(present, 1, false) OVER (PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id)
)
SELECT user_id, friend_id, (sum(present::INT) OVER w)::INT AS period_no,
       event_time AS started_at, lead(event_time) OVER w AS ended_at
FROM flips WINDOW w AS (PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id) QUALIFY present

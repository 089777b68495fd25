WITH spans AS (
    SELECT user_id, friend_id, coalesce(event_time, '-infinity') AS since, coalesce(lead(event_time) OVER w, 'infinity') AS until
    FROM link_states WINDOW w AS (PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id)
    QUALIFY present
), listed_by_friend AS (
    SELECT event_id, event_time, adds.user_id, spans.friend_id
    FROM adds JOIN spans ON spans.user_id = adds.friend_id AND since < event_time AND event_time <= until
), shared AS (
    SELECT event_id, count(*) AS shared_count FROM listed_by_friend JOIN spans USING (user_id, friend_id)
    WHERE since < event_time AND event_time <= until GROUP BY 1
)
SELECT event_id, user_id, friend_id, coalesce(shared_count, 0) AS shared_count,
       event_id IN (SELECT event_id FROM listed_by_friend WHERE user_id = friend_id) AS returns_link
FROM adds LEFT JOIN shared USING (event_id)

SELECT a.event_id, a.user_id, a.friend_id, r.event_id AS reply_event_id, r.event_time AS replied_at
FROM adds a LEFT JOIN adds r ON r.user_id = a.friend_id AND r.friend_id = a.user_id
                            AND r.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 24 HOUR
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY r.event_time, r.event_id) = 1

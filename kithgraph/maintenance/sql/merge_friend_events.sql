WITH compared AS (
    SELECT user_id, friend_id, exported IS NOT NULL AS exported, present IS NOT NULL AS present
    FROM (SELECT *, true AS exported FROM links)
    FULL JOIN (SELECT *, true AS present FROM current_links) USING (user_id, friend_id)
)
SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id) FILTER (present), '') AS friends,
       count(*) FILTER (NOT exported) AS gained, count(*) FILTER (NOT present) AS lost
FROM (SELECT user_id FROM adjacency UNION SELECT user_id FROM valid_events) LEFT JOIN compared USING (user_id)
GROUP BY 1

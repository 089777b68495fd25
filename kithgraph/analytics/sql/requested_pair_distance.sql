WITH first_steps AS (
    SELECT request_id, target_id, friend_id AS reached FROM requests JOIN neighbours ON user_id = viewer_id
), second_steps AS (
    SELECT DISTINCT request_id, target_id, friend_id AS reached FROM first_steps JOIN neighbours ON user_id = reached
), chains AS (
    SELECT request_id, 0 AS hops FROM requests WHERE viewer_id = target_id
    UNION ALL SELECT request_id, 1 FROM first_steps WHERE reached = target_id
    UNION ALL SELECT request_id, 2 FROM second_steps WHERE reached = target_id
    UNION ALL SELECT request_id, 3 FROM second_steps JOIN neighbours ON user_id = reached AND friend_id = target_id
)
SELECT request_id, viewer_id, target_id, min(hops) AS hops FROM requests LEFT JOIN chains USING (request_id) GROUP BY 1, 2, 3

WITH RECURSIVE smallest(user_id, component_id) USING KEY (user_id) AS (
    SELECT user_id, user_id FROM users
    UNION ALL
    SELECT n.friend_id, min(changed.component_id)
    FROM smallest changed JOIN neighbours n ON n.user_id = changed.user_id
                          JOIN recurring.smallest known ON known.user_id = n.friend_id
    WHERE changed.component_id < known.component_id GROUP BY 1
)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size FROM smallest

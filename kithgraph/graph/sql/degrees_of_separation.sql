WITH RECURSIVE reached(user_id, hops, via_id) USING KEY (user_id) AS (
    (SELECT user_id, 0, NULL::BIGINT FROM degrees ORDER BY degree DESC, user_id LIMIT 1)
    UNION ALL
    SELECT friend_id, min(hops) + 1, min(user_id) FROM reached JOIN neighbours USING (user_id)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.reached) GROUP BY 1
)
SELECT user_id, hops, via_id FROM users LEFT JOIN reached USING (user_id)

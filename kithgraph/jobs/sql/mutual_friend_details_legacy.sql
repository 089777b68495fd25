SELECT user_a, user_b, '[' || coalesce(string_agg(name || ':' || state, ',' ORDER BY friend_id), '') || ']' AS details
FROM legacy_mutual LEFT JOIN (SELECT * FROM profiles WHERE state <> '') ON user_id = friend_id GROUP BY 1, 2

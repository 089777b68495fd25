SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS mutual_friends
FROM legacy_mutual GROUP BY 1, 2

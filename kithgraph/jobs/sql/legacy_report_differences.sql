WITH legacy AS (
    SELECT user_a, user_b, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS old_friends
    FROM legacy_mutual GROUP BY 1, 2
)
SELECT user_a, user_b,
       CASE WHEN old_friends IS NULL THEN 'insert' WHEN mutual_friends IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       old_friends, mutual_friends AS new_friends
FROM legacy FULL JOIN mutual_lists USING (user_a, user_b)
WHERE old_friends IS DISTINCT FROM mutual_friends

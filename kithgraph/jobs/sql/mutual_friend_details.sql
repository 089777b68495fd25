WITH items AS (
    SELECT user_a, user_b, friend_id, coalesce(name, 'null') || ':' || coalesce(state, 'null') AS item
    FROM mutual JOIN profiles ON user_id = friend_id
)
SELECT user_a, user_b, '[' || coalesce(string_agg(item, ',' ORDER BY friend_id), '') || ']' AS details
FROM pairs LEFT JOIN items USING (user_a, user_b) GROUP BY 1, 2

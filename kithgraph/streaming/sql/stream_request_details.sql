WITH items AS (SELECT user_id AS friend_id, coalesce(name, 'null') || ':' || coalesce(state, 'null') AS item FROM profiles)
SELECT request_id, viewer_id, target_id, count(friend_id) AS shared_count,
       '[' || coalesce(string_agg(item, ',' ORDER BY friend_id), '') || ']' AS details
FROM requests LEFT JOIN requested_friends USING (request_id) LEFT JOIN items USING (friend_id)
WHERE viewer_id <> target_id GROUP BY 1, 2, 3

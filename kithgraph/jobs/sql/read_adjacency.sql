SELECT user_id, coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS friends,
       count(friend_id) AS friend_count, line_count
FROM (SELECT user_id, count(*) AS line_count FROM adjacency GROUP BY 1) LEFT JOIN links USING (user_id)
GROUP BY user_id, line_count

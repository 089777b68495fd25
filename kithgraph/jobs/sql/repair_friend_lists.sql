SELECT users.user_id, coalesce(string_agg(n.friend_id, ',' ORDER BY n.friend_id), '') AS friends,
       count(n.friend_id) - count(links.friend_id) AS added_count
FROM users LEFT JOIN neighbours n ON n.user_id = users.user_id
           LEFT JOIN links ON links.user_id = n.user_id AND links.friend_id = n.friend_id
GROUP BY 1

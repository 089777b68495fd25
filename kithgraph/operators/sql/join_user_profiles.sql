SELECT user_id, friends, address, age
FROM (SELECT user_id, string_agg(friend_id, ',' ORDER BY friend_id) AS friends FROM links GROUP BY 1)
FULL JOIN dated USING (user_id)

SELECT user_id, count(lists) AS friend_count, count(listed) AS listed_by, count(lists + listed) AS two_way_count
FROM (SELECT *, 1 AS lists FROM current_links)
FULL JOIN (SELECT friend_id AS user_id, user_id AS friend_id, 1 AS listed FROM current_links) USING (user_id, friend_id)
GROUP BY 1

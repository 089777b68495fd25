SELECT friend_id,
       friend_id IN (SELECT user_id FROM adjacency) AS has_line,
       friend_id IN (SELECT user_id FROM profiles) AS has_profile,
       friend_id IN (SELECT user_id FROM dated) AS has_age,
       listed_by
FROM (SELECT friend_id, count(*) AS listed_by FROM links GROUP BY 1)
WHERE friend_id NOT IN (SELECT user_id FROM adjacency INTERSECT SELECT user_id FROM dated)

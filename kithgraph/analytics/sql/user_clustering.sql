SELECT user_id, degree, count(friend_id) AS triangles,
       if(degree < 2, 0, triangles / (degree * (degree - 1) / 2)) AS clustering
FROM degrees LEFT JOIN common ON friend_id = user_id GROUP BY 1, 2

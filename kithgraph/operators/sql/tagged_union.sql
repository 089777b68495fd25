SELECT 'friends' AS source, line_id, user_id, array_to_string(friends, ',') AS friends
FROM adjacency WHERE len(friends) > 0
UNION ALL BY NAME SELECT 'profiles' AS source, line_id, user_id, address, age FROM records WHERE dob IS NOT NULL

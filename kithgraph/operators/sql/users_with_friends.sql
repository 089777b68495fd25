SELECT line_id, user_id, array_to_string(friends, ',') AS friends FROM adjacency WHERE len(adjacency.friends) > 0

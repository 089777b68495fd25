SELECT l.user_id, friend_id, name, mutual_count,
       row_number() OVER (PARTITION BY l.user_id ORDER BY mutual_count DESC, friend_id)::INT AS place
FROM links l JOIN mutual_lists ON user_a = least(l.user_id, friend_id) AND user_b = greatest(l.user_id, friend_id)
             LEFT JOIN profiles ON profiles.user_id = friend_id
QUALIFY place <= 10

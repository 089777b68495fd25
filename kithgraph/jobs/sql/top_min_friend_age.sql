SELECT * FROM youngest ORDER BY min_friend_age DESC NULLS LAST, user_id LIMIT 10

SELECT user_id || chr(9) || coalesce(address, 'null') || ':' || coalesce(min_friend_age::VARCHAR, 'null') AS line
FROM youngest

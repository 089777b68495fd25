SELECT state, row_number() OVER (PARTITION BY state ORDER BY min_friend_age DESC NULLS LAST, user_id)::INT AS place,
       user_id, youngest.address, min_friend_age
FROM youngest JOIN dated USING (user_id) WHERE state <> '' QUALIFY place <= 10

SELECT links.user_id, friend_id, name, state FROM links JOIN profiles ON profiles.user_id = friend_id

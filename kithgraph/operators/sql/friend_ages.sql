SELECT links.user_id, friend_id, age FROM links LEFT JOIN dated ON dated.user_id = friend_id

SELECT user_id, friend_id FROM links

SELECT user_id, name, state, address FROM profiles

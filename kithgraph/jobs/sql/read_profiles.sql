SELECT user_id, name, street, city, state, dob_raw, line_id FROM profiles

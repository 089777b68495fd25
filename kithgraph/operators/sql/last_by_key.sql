SELECT user_id, line_id, name, street, city, state, dob_raw FROM profiles

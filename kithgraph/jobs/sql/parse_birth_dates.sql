SELECT line_id, user_id, dob_raw, dob IS NOT NULL AS is_valid, dob, age FROM records

SELECT user_id, name, street, city, state, dob_raw, changed_at FROM last_updates WHERE change_type = 'upsert'
UNION ALL SELECT user_id, name, street, city, state, dob_raw, NULL FROM profiles ANTI JOIN last_updates USING (user_id)

SELECT user_a, user_b, mutual_count FROM mutual_lists ORDER BY mutual_count DESC, user_a, user_b LIMIT 10

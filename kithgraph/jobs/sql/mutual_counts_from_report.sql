SELECT user_a, user_b, mutual_count FROM mutual_lists

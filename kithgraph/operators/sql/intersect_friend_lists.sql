SELECT user_a, user_b, mutual_friends FROM mutual_lists WHERE two_way

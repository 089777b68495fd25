SELECT user_a || ',' || user_b AS pair_key, user_a, user_b FROM pairs ORDER BY pair_key

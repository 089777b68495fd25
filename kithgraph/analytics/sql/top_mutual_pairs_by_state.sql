SELECT a.state, row_number() OVER (PARTITION BY a.state ORDER BY mutual_count DESC, user_a, user_b)::INT AS place,
       user_a, user_b, mutual_count
FROM mutual_lists JOIN states a ON a.user_id = user_a JOIN states b ON b.user_id = user_b AND b.state = a.state
QUALIFY place <= 10

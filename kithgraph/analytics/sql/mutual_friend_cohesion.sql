WITH acquaintances AS (
    SELECT one.user_a, one.user_b, count(*) // 2 AS inner_pairs, count(DISTINCT one.friend_id) AS acquainted
    FROM mutual one JOIN mutual other USING (user_a, user_b)
                    JOIN neighbours n ON n.user_id = one.friend_id AND n.friend_id = other.friend_id
    GROUP BY 1, 2
)
SELECT user_a, user_b, mutual_count, coalesce(inner_pairs, 0) AS inner_pairs,
       mutual_count - coalesce(acquainted, 0) AS lone_count,
       coalesce(inner_pairs, 0) / (mutual_count * (mutual_count - 1) / 2) AS density
FROM mutual_lists LEFT JOIN acquaintances USING (user_a, user_b) WHERE mutual_count >= 2

SELECT user_a, user_b, greatest(sum(occurrences - 1), 1)::BIGINT AS mutual_count
FROM legacy_occurrences GROUP BY 1, 2 ORDER BY mutual_count DESC, user_a, user_b LIMIT 10

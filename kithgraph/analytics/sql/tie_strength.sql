WITH scored AS (
    SELECT user_a, user_b, count(friend_id) AS common_count, coalesce(sum(1 / ln(degree)), 0) AS adamic_adar
    FROM pairs LEFT JOIN common USING (user_a, user_b) LEFT JOIN degrees ON user_id = friend_id GROUP BY 1, 2
)
SELECT user_a, user_b, common_count,
       coalesce(common_count / nullif(a.degree + b.degree - 2 - common_count, 0), 0) AS overlap, adamic_adar
FROM scored JOIN degrees a ON a.user_id = user_a JOIN degrees b ON b.user_id = user_b

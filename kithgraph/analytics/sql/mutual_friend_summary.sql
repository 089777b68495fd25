WITH described AS (
    SELECT user_a, user_b, friend_id, age, s.state, count(s.state) OVER (PARTITION BY user_a, user_b, s.state) AS residents
    FROM mutual LEFT JOIN dated d ON d.user_id = friend_id LEFT JOIN states s ON s.user_id = friend_id
)
SELECT user_a, user_b, count(*) AS mutual_count, min(age) AS min_age,
       first(friend_id ORDER BY age, friend_id) FILTER (age IS NOT NULL) AS youngest_id,
       count(DISTINCT state) AS state_count, first(state ORDER BY residents DESC, state) AS top_state
FROM described GROUP BY 1, 2

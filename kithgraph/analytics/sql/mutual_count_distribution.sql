SELECT mutual_count, count(*) AS pair_count, avg((home_a.state = home_b.state)::INT) AS same_state_share,
       avg(abs(a.age - b.age)) AS mean_age_gap
FROM mutual_lists LEFT JOIN states home_a ON home_a.user_id = user_a LEFT JOIN states home_b ON home_b.user_id = user_b
                  LEFT JOIN dated a ON a.user_id = user_a LEFT JOIN dated b ON b.user_id = user_b
GROUP BY 1

WITH cells AS (
    SELECT (floor(own.age / 10) * 10)::INT AS user_band, (floor(f.age / 10) * 10)::INT AS friend_band, count(*) AS link_count
    FROM links l JOIN dated own ON own.user_id = l.user_id JOIN dated f ON f.user_id = friend_id GROUP BY 1, 2
)
SELECT *, link_count / sum(link_count) OVER (PARTITION BY user_band) AS share,
       share / (sum(link_count) OVER (PARTITION BY friend_band) / sum(link_count) OVER ()) AS lift
FROM cells

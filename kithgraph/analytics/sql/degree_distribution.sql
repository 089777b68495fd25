WITH around AS (
    SELECT n.user_id, avg(degree) AS mean_degree FROM neighbours n JOIN degrees ON degrees.user_id = friend_id GROUP BY 1
)
SELECT degree, count(*) AS user_count,
       sum(count(*)) OVER (ORDER BY degree DESC) / sum(count(*)) OVER () AS share_at_least,
       avg(mean_degree) AS mean_neighbour_degree, count(*) FILTER (mean_degree > degree) AS outdone_users
FROM degrees LEFT JOIN around USING (user_id) GROUP BY 1

SELECT ['city', 'state', 'all'][1 + grouping(state) + grouping(city)] AS area_level, state, city, count(*) AS user_count,
       avg(age) AS mean_age, count(*) FILTER (friend_count IS NULL) AS friendless_users,
       avg(coalesce(friend_count, 0)) AS mean_friends, avg(min_friend_age) AS mean_min_friend_age
FROM dated LEFT JOIN youngest USING (user_id)
           LEFT JOIN (SELECT user_id, count(*) AS friend_count FROM links GROUP BY 1) USING (user_id)
GROUP BY ROLLUP (state, city) HAVING count(*) > 0

SELECT count(*) AS user_count,
       (SELECT count(*) FROM links) AS link_count,
       (SELECT count(*) FROM pairs) AS pair_count,
       (SELECT count(*) FROM pairs WHERE NOT two_way) AS one_way_pairs,
       count(*) FILTER (degree = 0) AS isolated_users,
       coalesce(max(degree), 0) AS max_degree,
       (SELECT count(*) // 3 FROM common) AS triangles,
       (SELECT count(*) FROM common) / nullif(sum(degree * (degree - 1) / 2), 0) AS transitivity,
       (SELECT nullif(corr(a.degree, b.degree), 'nan')
        FROM neighbours n JOIN degrees a ON a.user_id = n.user_id
                          JOIN degrees b ON b.user_id = n.friend_id) AS degree_correlation
FROM degrees

WITH standing AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b, count(*) AS link_count
    FROM current_links GROUP BY 1, 2
)
SELECT mutual_count, count(*) AS pair_count, count(*) FILTER (link_count IS NULL) AS ended_pairs,
       count(*) FILTER (link_count = 1) AS halved_pairs, (ended_pairs + halved_pairs) / pair_count AS break_rate
FROM mutual_lists LEFT JOIN standing USING (user_a, user_b) WHERE two_way GROUP BY 1

WITH sizes AS (SELECT user_id, count(*) AS size FROM links GROUP BY user_id)
SELECT user_a, user_b, count(*) AS list_count, max(size) FILTER (user_id = user_a) AS size_a,
  max(size) FILTER (user_id = user_b) AS size_b, any_value(mutual_count) AS shared_count
FROM mutual_lists JOIN (links JOIN sizes USING (user_id))
  ON user_a = least(user_id, friend_id) AND user_b = greatest(user_id, friend_id)
GROUP BY user_a, user_b

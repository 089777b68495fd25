SELECT user_id, count(*) AS friend_count, row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place
FROM links GROUP BY 1 QUALIFY place <= 10

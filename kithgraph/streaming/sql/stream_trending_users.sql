WITH windowed AS (
    SELECT to_timestamp((floor(epoch(event_time) / 21600) - unnest(range(4))) * 21600) AS window_start, user_id, friend_id
    FROM adds
)
SELECT window_start,
       row_number() OVER (PARTITION BY window_start ORDER BY count(DISTINCT user_id) DESC, friend_id)::INT AS place,
       friend_id, count(DISTINCT user_id) AS adder_count
FROM windowed GROUP BY window_start, friend_id QUALIFY place <= 10

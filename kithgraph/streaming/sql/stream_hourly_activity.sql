SELECT to_timestamp(floor(epoch(event_time) / 3600) * 3600) AS hour_start,
       count(*) FILTER (event_type = 'add') AS add_count, count(*) FILTER (event_type = 'remove') AS remove_count,
       count(DISTINCT user_id) AS active_users, count(*) FILTER (logged_at > event_time + INTERVAL 1 HOUR) AS late_count
FROM valid_events GROUP BY 1

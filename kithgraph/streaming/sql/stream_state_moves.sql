SELECT coalesce(p.state, '') AS from_state,
       coalesce(CASE change_type WHEN 'upsert' THEN u.state WHEN 'delete' THEN '' ELSE p.state END, '') AS to_state,
       count(*) AS user_count
FROM profiles p FULL JOIN last_updates u USING (user_id) GROUP BY 1, 2

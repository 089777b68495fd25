SELECT request_id, viewer_id, target_id,
       CASE WHEN viewer_id <> target_id THEN coalesce(string_agg(r.friend_id, ',' ORDER BY r.friend_id), '') END AS shared_friends,
       CASE WHEN viewer_id <> target_id THEN count(r.friend_id) END AS shared_count,
       CASE WHEN viewer_id <> target_id THEN count(n.user_id) > 0 END AS is_pair
FROM requests LEFT JOIN requested_friends r USING (request_id)
              LEFT JOIN neighbours n ON n.user_id = viewer_id AND n.friend_id = target_id
GROUP BY 1, 2, 3

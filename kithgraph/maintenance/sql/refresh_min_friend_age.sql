WITH dated_updates AS (
    SELECT *, CASE WHEN change_type = 'upsert' AND regexp_full_match(dob_raw, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
                        AND dob_raw NOT LIKE '%/0000' THEN try_strptime(dob_raw, '%m/%d/%Y') END AS dob
    FROM valid_updates
), updated_ages AS (
    SELECT user_id, (2025 - year(dob) - (month(dob) * 100 + day(dob) > 615)::INT)::INT AS age
    FROM dated_updates WHERE change_type = 'delete' OR dob IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
), current_ages AS (
    SELECT * FROM updated_ages UNION ALL SELECT user_id, age FROM dated ANTI JOIN updated_ages USING (user_id)
), refreshed AS (
    SELECT l.user_id, min(age) AS new_min_age
    FROM current_links l LEFT JOIN current_ages a ON a.user_id = l.friend_id GROUP BY 1
)
SELECT coalesce(o.user_id, n.user_id) AS user_id,
       CASE WHEN o.user_id IS NULL THEN 'insert' WHEN n.user_id IS NULL THEN 'delete' ELSE 'update' END AS change_type,
       min_friend_age AS old_min_age, new_min_age
FROM youngest o FULL JOIN refreshed n ON o.user_id = n.user_id
WHERE o.user_id IS NULL OR n.user_id IS NULL OR min_friend_age IS DISTINCT FROM new_min_age

WITH steps AS (
    SELECT user_id, changed_at, change_type = 'upsert' AS present, street, city, state FROM valid_updates
    QUALIFY update_id = max(update_id) OVER (PARTITION BY user_id, changed_at)
    UNION ALL SELECT user_id, NULL, true, street, city, state FROM profiles
), turns AS (
    SELECT * FROM steps WINDOW w AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST)
    QUALIFY present <> lag(present, 1, false) OVER w
         OR present AND (street IS DISTINCT FROM lag(street) OVER w OR city IS DISTINCT FROM lag(city) OVER w
                         OR state IS DISTINCT FROM lag(state) OVER w)
)
SELECT user_id, (sum(present::INT) OVER w)::INT AS period_no, street, city, state,
       changed_at AS valid_from, lead(changed_at) OVER w AS valid_to
FROM turns WINDOW w AS (PARTITION BY user_id ORDER BY changed_at NULLS FIRST) QUALIFY present

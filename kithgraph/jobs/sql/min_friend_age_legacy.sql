WITH last_entries AS (
    SELECT * FROM entries QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), aged AS (
    SELECT user_id, address, 2025 - regexp_extract(dob_raw, '^[0-9]+/[0-9]+/([0-9]+)', 1)::INT AS age FROM records
    WHERE regexp_matches(dob_raw, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{1,4}([^0-9]|$)')
    QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), minimums AS (
    SELECT e.user_id, own.address, coalesce(min(friend.age), 2147483647) AS min_friend_age
    FROM last_entries e LEFT JOIN aged friend ON friend.user_id = e.friend_id
                        LEFT JOIN aged own ON own.user_id = e.user_id
    GROUP BY 1, 2
)
SELECT *, CASE WHEN row_number() OVER ranking <= 10 THEN row_number() OVER ranking END::INT AS place
FROM minimums WINDOW ranking AS (ORDER BY min_friend_age DESC, user_id)

WITH identities AS (
    SELECT user_id, dob, [lower(regexp_replace(trim(field, ' '), ' +', ' ', 'g')) FOR field IN [name, street, city, state]] AS fields
    FROM dated WHERE trim(name, ' ') <> '' AND trim(street, ' ') <> ''
), members AS (
    SELECT user_id, min(user_id) OVER w AS keeper_id, count(*) OVER w AS group_size
    FROM identities WINDOW w AS (PARTITION BY fields, dob) QUALIFY group_size > 1
), shared AS (
    SELECT m.user_id, count(*) AS shared_count
    FROM members m JOIN links a ON a.user_id = m.user_id JOIN links b ON b.user_id = keeper_id AND b.friend_id = a.friend_id
    GROUP BY 1
)
SELECT user_id, keeper_id, group_size, CASE WHEN user_id <> keeper_id THEN coalesce(shared_count, 0) END AS shared_count
FROM members LEFT JOIN shared USING (user_id)

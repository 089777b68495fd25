WITH items AS (
    SELECT user_id AS friend_id, coalesce(name, 'null') || ':' || coalesce(state, 'null') AS item FROM profiles
), paged AS (
    SELECT *, (row_number() OVER (PARTITION BY user_id ORDER BY friend_id) + 99) // 100 AS page FROM links
)
SELECT user_id, page, '[' || coalesce(string_agg(item, ',' ORDER BY friend_id), '') || ']' AS details
FROM paged LEFT JOIN items USING (friend_id) GROUP BY 1, 2

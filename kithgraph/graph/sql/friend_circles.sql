WITH RECURSIVE steps AS (
    SELECT friend_id AS user_id, user_a AS here, user_b AS there FROM common
    UNION ALL SELECT friend_id, user_b, user_a FROM common
), reachable(user_id, member_id, from_id) AS (
    SELECT user_id, friend_id, friend_id FROM neighbours
    UNION
    SELECT r.user_id, there, from_id FROM reachable r JOIN steps ON steps.user_id = r.user_id AND here = member_id
    WHERE from_id < there
)
SELECT user_id, circle_id, count(*) AS circle_size
FROM (SELECT user_id, member_id, min(from_id) AS circle_id FROM reachable GROUP BY 1, 2) GROUP BY 1, 2

WITH RECURSIVE filled(user_id, state, round_no) USING KEY (user_id) AS (
    SELECT user_id, state, 0 FROM states
    UNION ALL
    SELECT friend_id, first(state ORDER BY votes DESC, state), max(round_no) + 1
    FROM (SELECT friend_id, state, count(*) AS votes, max(round_no) AS round_no
          FROM recurring.filled JOIN neighbours USING (user_id) GROUP BY 1, 2)
    WHERE friend_id NOT IN (SELECT user_id FROM recurring.filled) GROUP BY 1
)
SELECT user_id, state, round_no FROM users LEFT JOIN filled USING (user_id) WHERE round_no IS DISTINCT FROM 0

WITH RECURSIVE partners AS (
    SELECT a.user_id, a.friend_id, count(*) OVER (PARTITION BY a.user_id) AS partner_count
    FROM links a JOIN links b ON b.user_id = a.friend_id AND b.friend_id = a.user_id
), members AS (
    SELECT DISTINCT user_id, partner_count FROM partners
), genuine AS (
    SELECT user_id FROM account_reviews WHERE is_fake IS NOT NULL GROUP BY 1 HAVING NOT arg_max(is_fake, review_id)
), walk(steps_left, user_id, trust) AS (
    SELECT ceil(log2(count(*) OVER ()))::INT, user_id, (user_id IN (SELECT user_id FROM genuine))::DOUBLE FROM members
    UNION ALL
    SELECT steps_left - 1, friend_id, sum(trust / partner_count)
    FROM walk JOIN partners USING (user_id) WHERE steps_left > 0 GROUP BY 1, 2
)
SELECT user_id, trust, trust / partner_count AS score FROM walk JOIN members USING (user_id) WHERE steps_left = 0

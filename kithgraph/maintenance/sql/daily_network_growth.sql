WITH spans AS (
    SELECT *, lead(event_day) OVER (PARTITION BY user_id, friend_id ORDER BY event_time NULLS FIRST, event_id) AS next_day
    FROM link_states QUALIFY present
), alive AS (
    SELECT days.event_day, user_id, friend_id
    FROM (SELECT DISTINCT event_day FROM valid_events) days
    JOIN spans ON coalesce(spans.event_day, DATE '0001-01-01') <= days.event_day
              AND days.event_day < coalesce(next_day, DATE '9999-12-31')
), counted AS (
    SELECT event_day, count(user_id) AS link_count, count(DISTINCT user_id) AS users_with_friends,
           count(DISTINCT (least(user_id, friend_id), greatest(user_id, friend_id))) FILTER (user_id IS NOT NULL) AS pair_count
    FROM (SELECT DISTINCT event_day FROM valid_events) LEFT JOIN alive USING (event_day) GROUP BY 1
)
SELECT event_day, link_count, pair_count, link_count - pair_count AS two_way_pairs, users_with_friends FROM counted

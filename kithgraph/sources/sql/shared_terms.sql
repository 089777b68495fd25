-- The terms that the query definitions share. Ages are taken on 2025-06-15.
WITH friend_fields AS (
    SELECT *, split_part(line, chr(9), 1) AS owner_text, string_split(split_part(line, chr(9), 2), ',') AS tokens
    FROM friend_lines
), headed_friend_lines AS (
    SELECT *,
           CASE WHEN regexp_full_match(owner_text, ' *[+-]?[0-9]+ *') THEN try_cast(owner_text AS BIGINT) END AS user_id,
           [try_cast(token AS BIGINT) FOR token IN tokens
               IF regexp_full_match(token, ' *[+-]?[0-9]+ *') AND try_cast(token AS BIGINT) IS NOT NULL] AS friends
    FROM friend_fields
), adjacency AS (
    SELECT line_id, user_id, friends FROM headed_friend_lines WHERE user_id IS NOT NULL
), entries AS (
    SELECT line_id, user_id, unnest(friends) AS friend_id FROM adjacency
), links AS (
    SELECT DISTINCT user_id, friend_id FROM entries WHERE user_id <> friend_id
), neighbours AS (
    SELECT user_id, friend_id FROM links UNION SELECT friend_id, user_id FROM links
), users AS (
    SELECT user_id FROM adjacency UNION SELECT friend_id FROM links
), degrees AS (
    SELECT user_id, count(friend_id) AS degree FROM users LEFT JOIN neighbours USING (user_id) GROUP BY user_id
), pairs AS (
    SELECT least(user_id, friend_id) AS user_a, greatest(user_id, friend_id) AS user_b,
           bool_or(user_id < friend_id) AS a_lists_b, bool_or(user_id > friend_id) AS b_lists_a, count(*) = 2 AS two_way
    FROM links GROUP BY 1, 2
), mutual AS (
    SELECT user_a, user_b, a.friend_id
    FROM pairs JOIN links a ON a.user_id = user_a JOIN links b ON b.user_id = user_b AND b.friend_id = a.friend_id
    WHERE two_way
), mutual_lists AS (
    SELECT user_a, user_b, two_way, count(friend_id) AS mutual_count,
           coalesce(string_agg(friend_id, ',' ORDER BY friend_id), '') AS mutual_friends
    FROM pairs LEFT JOIN mutual USING (user_a, user_b) GROUP BY 1, 2, 3
), common AS (
    SELECT user_a, user_b, a.friend_id
    FROM pairs JOIN neighbours a ON a.user_id = user_a
               JOIN neighbours b ON b.user_id = user_b AND b.friend_id = a.friend_id
), legacy_occurrences AS (
    SELECT least(e.user_id, e.friend_id) AS user_a, greatest(e.user_id, e.friend_id) AS user_b,
           copied.friend_id, count(*) AS occurrences
    FROM entries e JOIN entries copied USING (line_id) GROUP BY 1, 2, 3
), legacy_mutual AS (
    SELECT user_a, user_b, CASE WHEN nth > 0 THEN friend_id END AS friend_id
    FROM (SELECT *, unnest(range(occurrences)) AS nth FROM legacy_occurrences)
), profile_fields AS (
    SELECT line_id, file_name, line,
           CASE WHEN regexp_full_match(f[1], ' *[+-]?[0-9]+ *') THEN try_cast(f[1] AS BIGINT) END AS user_id,
           f[2] AS name, f[4] AS street, f[5] AS city, f[6] AS state, f[10] AS dob_raw,
           CASE WHEN regexp_full_match(f[10], '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}') AND f[10] NOT LIKE '%/0000'
                THEN try_strptime(f[10], '%m/%d/%Y')::DATE END AS dob
    FROM (SELECT *, string_split(line, ',') AS f FROM profile_lines)
), records AS (
    SELECT *, street || ',' || city || ',' || state AS address,
           (2025 - year(dob) - (month(dob) * 100 + day(dob) > 615)::INT)::INT AS age
    FROM profile_fields WHERE user_id IS NOT NULL
), profiles AS (
    SELECT * FROM records QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), dated AS (
    SELECT * FROM records WHERE dob IS NOT NULL QUALIFY line_id = max(line_id) OVER (PARTITION BY user_id)
), states AS (
    SELECT user_id, state FROM profiles WHERE state <> ''
), youngest AS (
    SELECT links.user_id, own.address, min(friend.age) AS min_friend_age
    FROM links LEFT JOIN dated friend ON friend.user_id = links.friend_id
               LEFT JOIN dated own ON own.user_id = links.user_id
    GROUP BY 1, 2
), valid_events AS (
    SELECT DISTINCT *, make_timestamp(epoch_us(event_time))::DATE AS event_day FROM friend_events
    WHERE user_id <> friend_id AND event_time IS NOT NULL AND event_type IN ('add', 'remove')
), adds AS (
    SELECT * FROM valid_events WHERE event_type = 'add'
), link_states AS (
    SELECT user_id, friend_id, event_type = 'add' AS present, event_time, event_day, event_id FROM valid_events
    UNION ALL BY NAME SELECT user_id, friend_id, true AS present FROM links
), current_links AS (
    SELECT user_id, friend_id FROM link_states GROUP BY 1, 2
    HAVING last(present ORDER BY event_time NULLS FIRST, event_id)
), valid_updates AS (
    SELECT DISTINCT * FROM profile_updates
    WHERE user_id IS NOT NULL AND changed_at IS NOT NULL AND change_type IN ('upsert', 'delete')
), last_updates AS (
    SELECT * FROM valid_updates
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY changed_at DESC, update_id DESC) = 1
), requests AS (
    SELECT DISTINCT request_id, viewer_id, target_id FROM pair_requests
), requested_friends AS (
    SELECT request_id, a.friend_id
    FROM requests JOIN links a ON a.user_id = viewer_id
                  JOIN links b ON b.user_id = target_id AND b.friend_id = a.friend_id
)

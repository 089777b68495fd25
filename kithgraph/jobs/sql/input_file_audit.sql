WITH all_lines AS (
    SELECT 'friends' AS source, file_name, line_id, line, user_id,
           len([token FOR token IN tokens IF token <> '']) > len(friends) AS damaged
    FROM headed_friend_lines
    UNION ALL SELECT 'profiles', file_name, line_id, line, user_id, dob IS NULL FROM profile_fields
), marked AS (
    SELECT *, regexp_full_match(line, '[ \t]*') AS blank,
           line_id > min(line_id) OVER (PARTITION BY source, user_id) AS repeated
    FROM all_lines
)
SELECT source, file_name, count(*) AS line_count,
       count(*) FILTER (blank) AS blank_lines,
       count(*) FILTER (user_id IS NULL AND NOT blank) AS bad_id_lines,
       count(user_id) FILTER (damaged) AS damaged_lines,
       count(user_id) FILTER (repeated) AS repeated_id_lines
FROM marked GROUP BY 1, 2

SELECT l.user_id, friend_id, name, make_date(2025, month(dob), day(dob)) AS birthday, (2025 - year(dob))::INT AS turning
FROM links l JOIN dated ON dated.user_id = friend_id
WHERE dob < DATE '2025-06-15' AND month(dob) = 6 AND day(dob) BETWEEN 15 AND 21

WITH residents AS (SELECT *, count(*) OVER (PARTITION BY state) AS population FROM states)
SELECT least(a.state, b.state) AS state_a, greatest(a.state, b.state) AS state_b, count(*) AS pair_count,
       count(*) / any_value(if(a.state = b.state, a.population * (a.population - 1) / 2, a.population * b.population)) AS connectedness
FROM pairs JOIN residents a ON a.user_id = user_a JOIN residents b ON b.user_id = user_b GROUP BY 1, 2

SELECT user_a, user_b, a_lists_b, b_lists_a,
       CASE WHEN two_way THEN 'two_way'
            WHEN if(a_lists_b, user_b, user_a) IN (SELECT user_id FROM adjacency) THEN 'not_returned'
            ELSE 'no_line' END AS status
FROM pairs

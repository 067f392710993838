-- Stage of each distinct grade item name.
WITH {{grades_cte}}
SELECT item_name,
       CASE WHEN regexp_matches(item_name, '(^|[^\pL\pM\p{Nd}\p{Pc}])[pP]r(e|\x{e9}|e\x{301})($|[^\pL\pM\p{Nd}\p{Pc}])') THEN 'PRE_TEST'
            WHEN regexp_matches(item_name, '(^|[^\pL\pM\p{Nd}\p{Pc}])[pP]ost($|[^\pL\pM\p{Nd}\p{Pc}])') THEN 'POST_TEST' END AS course_stage
FROM (SELECT DISTINCT item_name FROM extract_grades)

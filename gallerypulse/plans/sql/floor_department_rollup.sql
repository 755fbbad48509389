SELECT ['floor_department', 'floor', 'department',
           'total'][grouping(floor_name, department_name) + 1] AS group_level,
       floor_name, department_name, count(*) FILTER (fact = 'rating') AS ratings,
       avg(kind_value) FILTER (fact = 'rating') AS mean_score,
       count(*) FILTER (fact = 'request' AND kind_value = 0) AS assistance,
       count(*) FILTER (fact = 'request' AND kind_value = 1) AS emergencies,
       count(DISTINCT exhibition_id) AS active_exhibitions
FROM {{stored_presses}} JOIN {{places}} USING (exhibition_id) JOIN {{buttons}} USING (fact, kind_id)
GROUP BY CUBE (floor_name, department_name)
HAVING count(*) > 0

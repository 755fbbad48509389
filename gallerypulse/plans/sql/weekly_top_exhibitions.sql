WITH weekly AS (
    SELECT date_trunc('week', event_date)::DATE AS week_start, department_id, exhibition_id,
           count(*) AS ratings, sum(score) / count(*) AS mean_score
    FROM {{scored_ratings}} JOIN exhibitions USING (exhibition_id)
    GROUP BY ALL
    HAVING count(*) >= 5
)
SELECT week_start, department_id,
       row_number() OVER (PARTITION BY week_start, department_id
                          ORDER BY mean_score DESC, ratings DESC, exhibition_id)::INT AS place,
       exhibition_id, ratings, mean_score
FROM weekly
QUALIFY place <= 3

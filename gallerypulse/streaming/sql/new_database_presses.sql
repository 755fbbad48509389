WITH sound_floors AS (
    SELECT floor_id FROM floors WHERE length(rtrim(floor_name, ' ')) BETWEEN 1 AND 10
), sound_departments AS (
    SELECT department_id FROM departments WHERE length(rtrim(department_name, ' ')) BETWEEN 1 AND 30
), sound_exhibitions AS (
    SELECT exhibition_id FROM exhibitions
    WHERE length(rtrim(exhibition_name, ' ')) BETWEEN 1 AND 50
      AND length(rtrim(public_id, ' ')) BETWEEN 1 AND 10
      AND rtrim(description, ' ') IS DISTINCT FROM ''
      AND exhibition_start_date <= DATE '2025-05-04'
      AND floor_id IN (FROM sound_floors)
      AND (department_id IS NULL OR department_id IN (FROM sound_departments))
), kinds AS (
    SELECT 'rating' AS fact, rating_id AS kind_id, description FROM rating_kinds
    UNION ALL
    SELECT 'request', request_id, description FROM request_kinds
), sound_kinds AS (
    SELECT fact, min(kind_id) AS kind_id FROM kinds
    WHERE length(rtrim(description, ' ')) BETWEEN 1 AND 15
    GROUP BY fact, description
)
SELECT presses.* FROM {{new_feed_presses}} AS presses
SEMI JOIN sound_exhibitions USING (exhibition_id)
SEMI JOIN sound_kinds USING (fact, kind_id)

SELECT fact, fact_id, time_at, timezone('UTC', time_at)::DATE AS event_date, exhibition_id,
       public_id,
       exhibition_name, floor_name, department_name, kind_value, kind_label
FROM {{stored_presses}}
LEFT JOIN {{places}} USING (exhibition_id)
LEFT JOIN {{buttons}} USING (fact, kind_id)

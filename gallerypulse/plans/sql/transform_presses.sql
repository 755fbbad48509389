SELECT DISTINCT * FROM {{matched_archive}}

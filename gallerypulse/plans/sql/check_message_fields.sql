SELECT message_id, at_error, val_error, site_error,
       list_count([at_error, val_error, site_error])::INT AS n_errors
FROM {{message_verdicts}}
WHERE is_object

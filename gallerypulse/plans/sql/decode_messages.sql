SELECT message_id, decode_error,
       if(is_object, coalesce(at_kind, 'absent'), NULL) AS at_kind,
       if(is_object, coalesce(site_kind, 'absent'), NULL) AS site_kind,
       if(is_object, coalesce(val_kind, 'absent'), NULL) AS val_kind,
       if(is_object, coalesce(type_kind, 'absent'), NULL) AS type_kind
FROM {{message_fields}}

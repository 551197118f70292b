SELECT match_id, object_id, name, alias, object_type FROM roster

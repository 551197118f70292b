SELECT match_id, ts, event_type, object_id, object_key FROM changes

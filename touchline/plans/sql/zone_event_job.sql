SELECT match_id, ts, event_type, object_id, object_key, event_state FROM zone_events

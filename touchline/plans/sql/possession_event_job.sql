SELECT * FROM possession_events

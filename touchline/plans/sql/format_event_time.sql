SELECT seq, strftime(ts AT TIME ZONE 'UTC', '%Y.%m.%dT%H:%M:%S.%f') AS ts_text FROM positions

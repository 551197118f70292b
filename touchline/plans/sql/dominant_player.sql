SELECT match_id, make_timestamptz(batch_id * 1000000) AS batch_start, object_id, records FROM winners

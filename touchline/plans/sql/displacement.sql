SELECT match_id, object_id, ts, seq, x - px AS dx, y - py AS dy, z - pz AS dz, distance FROM track_steps

WITH e AS (SELECT match_id, ts, seq, event_state FROM zone_events WHERE event_type = 'ISONPITCH'),
x AS (
  SELECT a.match_id, a.ts AS start_ts,
         (SELECT min(b.ts) FROM e b WHERE b.match_id = a.match_id AND b.event_state = 1
            AND (b.ts > a.ts OR (b.ts = a.ts AND b.seq > a.seq))) AS end_ts
  FROM e a WHERE a.event_state = 0)
SELECT match_id, start_ts, end_ts, (epoch_us(end_ts) - epoch_us(start_ts)) / 1e6 AS seconds FROM x

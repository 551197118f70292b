SELECT p.match_id, p.object_id, p.ts, p.seq, p.x, p.y, p.z, r.name, r.alias, r.object_type
FROM positions p JOIN roster r ON r.match_id = p.match_id AND r.object_id = p.object_id

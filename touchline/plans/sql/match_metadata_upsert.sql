SELECT match_id, kickoff, pitch_length, pitch_width FROM matches

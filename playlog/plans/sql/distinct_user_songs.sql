-- Distinct (user, artist, track) triples.
SELECT DISTINCT user_id, artist_name, track_name FROM play_log

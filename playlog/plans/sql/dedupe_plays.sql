-- One copy of every distinct play log row.
SELECT DISTINCT user_id, played_on, artist_id, artist_name, track_id, track_name FROM play_log

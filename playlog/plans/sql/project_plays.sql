-- The four play columns of every log row.
SELECT user_id, played_on, artist_name, track_name FROM play_log

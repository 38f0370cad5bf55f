-- Latest play of the same user within the closed 20 minutes after each play.
SELECT user_id, played_on, artist_name, track_name,
       max(played_on) OVER (PARTITION BY user_id ORDER BY epoch_us(played_on)
                            RANGE BETWEEN CURRENT ROW AND 1200000000 FOLLOWING) AS window_end
FROM play_log WHERE played_on IS NOT NULL

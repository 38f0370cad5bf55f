-- Exact songs whose NFC, lower-cased, space-squeezed names coincide with another exact song's.
WITH counts AS (
  SELECT artist_name, track_name, CAST(count(*) AS BIGINT) AS play_count
  FROM play_log WHERE artist_name IS NOT NULL AND track_name IS NOT NULL
  GROUP BY artist_name, track_name
), folded AS (
  SELECT trim(regexp_replace(lower(nfc_normalize(artist_name)), '\s+', ' ', 'g')) AS folded_artist,
         trim(regexp_replace(lower(nfc_normalize(track_name)), '\s+', ' ', 'g')) AS folded_track,
         artist_name, track_name, play_count
  FROM counts
)
SELECT folded_artist, folded_track, artist_name, track_name, play_count
FROM (SELECT *, count(*) OVER (PARTITION BY folded_artist, folded_track) AS songs FROM folded)
WHERE songs >= 2

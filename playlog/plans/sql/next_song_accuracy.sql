-- Suggestions learned before 2008, tested on the steps from then on.
WITH ordered AS (
  SELECT played_on, artist_name AS from_artist, track_name AS from_track,
         lead(played_on) OVER w AS next_on, lead(artist_name) OVER w AS to_artist, lead(track_name) OVER w AS to_track
  FROM play_log WHERE played_on IS NOT NULL
  WINDOW w AS (PARTITION BY user_id ORDER BY played_on, artist_name NULLS FIRST, track_name NULLS FIRST)
), steps AS (
  SELECT *, next_on < TIMESTAMPTZ '2008-01-01 00:00:00+00' AS past FROM ordered
  WHERE epoch_us(next_on) - epoch_us(played_on) <= 1200000000
), suggestions AS (
  SELECT from_artist, from_track, to_artist, to_track,
         row_number() OVER (PARTITION BY from_artist, from_track
                            ORDER BY count(*) DESC, to_artist NULLS FIRST, to_track NULLS FIRST) AS place
  FROM steps WHERE past GROUP BY from_artist, from_track, to_artist, to_track
), popular AS (
  SELECT to_artist, to_track, row_number() OVER (ORDER BY count(*) DESC, to_artist NULLS FIRST, to_track NULLS FIRST) AS popular_place
  FROM steps WHERE past GROUP BY to_artist, to_track
), tested AS (
  SELECT s.place, p.popular_place,
         EXISTS (SELECT 1 FROM suggestions AS c WHERE c.from_artist IS NOT DISTINCT FROM t.from_artist
                 AND c.from_track IS NOT DISTINCT FROM t.from_track) AS covered
  FROM steps AS t
  LEFT JOIN suggestions AS s ON s.from_artist IS NOT DISTINCT FROM t.from_artist AND s.from_track IS NOT DISTINCT FROM t.from_track
       AND s.to_artist IS NOT DISTINCT FROM t.to_artist AND s.to_track IS NOT DISTINCT FROM t.to_track
  LEFT JOIN popular AS p ON p.to_artist IS NOT DISTINCT FROM t.to_artist AND p.to_track IS NOT DISTINCT FROM t.to_track
  WHERE NOT t.past
)
SELECT CAST(k AS INT) AS k, count(covered) AS tested, count(*) FILTER (WHERE covered) AS covered, count(*) FILTER (WHERE place <= k) AS hits,
       count(*) FILTER (WHERE popular_place <= k) AS popular_hits,
       CAST(count(*) FILTER (WHERE place <= k) AS DOUBLE) / nullif(count(covered), 0) AS hit_rate
FROM (VALUES (1), (5), (10)) AS cuts (k) LEFT JOIN tested ON true GROUP BY k

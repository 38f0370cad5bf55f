-- The play log as headerless CSV lines: quoting and backslash escapes only where needed, UTC times.
SELECT CASE WHEN user_id IS NULL THEN '' WHEN user_id = '' OR regexp_matches(user_id, '[,"\\\r\n]') OR starts_with(user_id, ' ') OR ends_with(user_id, ' ') THEN '"' || replace(replace(user_id, '\', '\\'), '"', '\"') || '"' ELSE user_id END
       || ',' || CASE WHEN played_on IS NULL THEN '' ELSE strftime(played_on AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%S.%g') || 'Z' END
       || ',' || CASE WHEN artist_id IS NULL THEN '' WHEN artist_id = '' OR regexp_matches(artist_id, '[,"\\\r\n]') OR starts_with(artist_id, ' ') OR ends_with(artist_id, ' ') THEN '"' || replace(replace(artist_id, '\', '\\'), '"', '\"') || '"' ELSE artist_id END
       || ',' || CASE WHEN artist_name IS NULL THEN '' WHEN artist_name = '' OR regexp_matches(artist_name, '[,"\\\r\n]') OR starts_with(artist_name, ' ') OR ends_with(artist_name, ' ') THEN '"' || replace(replace(artist_name, '\', '\\'), '"', '\"') || '"' ELSE artist_name END
       || ',' || CASE WHEN track_id IS NULL THEN '' WHEN track_id = '' OR regexp_matches(track_id, '[,"\\\r\n]') OR starts_with(track_id, ' ') OR ends_with(track_id, ' ') THEN '"' || replace(replace(track_id, '\', '\\'), '"', '\"') || '"' ELSE track_id END
       || ',' || CASE WHEN track_name IS NULL THEN '' WHEN track_name = '' OR regexp_matches(track_name, '[,"\\\r\n]') OR starts_with(track_name, ' ') OR ends_with(track_name, ' ') THEN '"' || replace(replace(track_name, '\', '\\'), '"', '\"') || '"' ELSE track_name END AS line
FROM play_log

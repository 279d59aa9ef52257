-- Each feed's objects that have bytes and match its pattern.
SELECT *, as_date(ingest_ds) - mark_date AS days_past_mark, [ingest_ds, ingest_ts] > [mark_ds, mark_ts] AS past_mark
FROM objects JOIN feeds USING (database_name, feed_name)
WHERE size_bytes > 0 AND try(regexp_matches(object_key, coalesce(pattern, '')))

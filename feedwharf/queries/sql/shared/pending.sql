-- The eligible objects after a usable mark and not after today.
SELECT * FROM eligible WHERE past_mark AND mark_date IS NOT NULL AND ingest_ds <= '20240801'

-- uses: ingest_interactions
SELECT DISTINCT * FROM ingest_interactions

-- Every term of the export with each id that it keeps.
-- uses: terms
WITH candidates AS (
    SELECT term_id, term_name, resolved_id, true AS by_id
    FROM terms JOIN taxon_map ON term_id = provided_id
    UNION
    SELECT term_id, term_name, resolved_id, false
    FROM terms JOIN taxon_map ON term_name = provided_name
    WHERE NOT EXISTS (SELECT 1 FROM taxon_map known WHERE known.provided_id = term_id)
)
SELECT * FROM candidates
WHERE resolved_id IN (SELECT taxon_id FROM taxon_cache WHERE taxon_id <> '')
QUALIFY row_number() OVER (PARTITION BY term_id, term_name ORDER BY resolved_id) <= 125

-- uses: taxa
WITH counted AS (
    SELECT *, (SELECT count(*) FROM taxa WHERE taxon_id = resolved_id) AS n_taxa
    FROM (SELECT DISTINCT nullif(COLUMNS(*), '') FROM taxon_map)
)
SELECT *,
       CASE WHEN provided_id IS NULL AND provided_name IS NULL THEN 'no_key'
            WHEN resolved_id IS NULL THEN 'no_target'
            WHEN n_taxa = 0 THEN 'dangling'
            ELSE 'usable' END AS status
FROM counted

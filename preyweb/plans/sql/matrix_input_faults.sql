-- uses: flagged_prey
SELECT fault, taxon_id, count(*) AS n_rows
FROM (
    SELECT 'bad_species_code' AS fault, pred_id AS taxon_id FROM flagged_prey WHERE id IS NULL
    UNION ALL SELECT 'no_path', prey_id FROM flagged_prey WHERE prey_path IS NULL
    UNION ALL SELECT 'no_category', prey_id FROM flagged_prey
              WHERE prey_path IS NOT NULL AND Categories_matched = 0
    UNION ALL SELECT 'several_categories', prey_id FROM flagged_prey WHERE Categories_matched > 1
)
GROUP BY ALL

-- uses: fish_prey_taxa
SELECT prey_id, prey_name, pred_id, pred_name, 'NONE' AS relation
FROM fish_prey_taxa
WHERE taxon_id IS NULL

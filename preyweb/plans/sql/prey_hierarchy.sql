-- uses: fish_prey_taxa
SELECT pred_id, pred_name, taxon_id AS prey_id, taxon_name AS prey_name,
       path_ids AS prey_path_ids, path_names AS prey_path
FROM fish_prey_taxa
WHERE taxon_id IS NOT NULL

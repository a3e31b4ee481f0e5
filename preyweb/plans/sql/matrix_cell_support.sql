-- uses: fish_prey_taxa, category_flags, ambiguous_ids, flagged_prey
WITH meals AS (
    SELECT id, name, prey_id, prey_name,
           flags.* EXCLUDE (taxon_id, path_names, Categories_matched)
    FROM fish_prey_taxa eaten
    JOIN (SELECT DISTINCT pred_id AS fish, id, name FROM flagged_prey)
      ON pred_id = fish AND pred_name IS NOT DISTINCT FROM name
    JOIN category_flags flags
      ON eaten.taxon_id = flags.taxon_id AND eaten.path_names IS NOT DISTINCT FROM flags.path_names
    WHERE eaten.taxon_id NOT IN (SELECT prey_id FROM ambiguous_ids)
)
SELECT id, name, category, count(DISTINCT (prey_id, prey_name)) AS n_prey
FROM (
    UNPIVOT meals ON COLUMNS(* EXCLUDE (id, name, prey_id, prey_name))
    INTO NAME category VALUE flag
)
WHERE flag = 1
GROUP BY ALL

-- uses: fish_prey_taxa, resolve_prey_rank, remove_homonyms
WITH stages AS (
    SELECT pred_id, prey_id, prey_name, 0 AS stage FROM fish_prey_taxa
    UNION SELECT pred_id, prey_id, prey_name, 1 FROM fish_prey_taxa WHERE taxon_id IS NOT NULL
    UNION SELECT pred_id, prey_id, prey_name, 2 FROM resolve_prey_rank WHERE rank_label = 'order'
    UNION SELECT pred_id, prey_id, prey_name, 3 FROM remove_homonyms WHERE rank_label = 'order'
    UNION SELECT pred_id, prey_id, prey_name, 4 FROM remove_homonyms
          WHERE rank_label = 'order' AND rank_id IS NOT NULL
)
SELECT pred_id,
       count(*) FILTER (stage = 0) AS n_prey,
       count(*) FILTER (stage = 1) AS n_matched,
       count(*) FILTER (stage = 2) AS n_with_order,
       count(*) FILTER (stage = 3) AS n_unambiguous,
       count(*) FILTER (stage = 4) AS n_voting
FROM stages
GROUP BY ALL

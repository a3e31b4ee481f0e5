-- The fishes' edges with each prey taxon's named order, class and family.
-- uses: fish_prey_taxa
SELECT prey_id, prey_name, pred_id, pred_name, 'SAME_AS' AS relation,
       taxon_id AS resolved_id, taxon_name AS resolved_name, taxon_rank AS resolved_rank,
       ids[list_position(labels, rank_label)] AS rank_id,
       names[list_position(labels, rank_label)] AS rank_name,
       rank_label
FROM (SELECT *, unnest(['order', 'class', 'family']) AS rank_label FROM fish_prey_taxa)
WHERE rank_name IS NOT NULL

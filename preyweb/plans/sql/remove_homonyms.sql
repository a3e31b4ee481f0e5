-- uses: marked_edges
SELECT DISTINCT rank_label, pred_id, pred_name, prey_id, prey_name, rank_id, rank_name
FROM marked_edges
WHERE n_links = 1 AND rank_label <> 'family'

-- uses: marked_edges
SELECT DISTINCT rank_label, prey_id, prey_name, resolved_id, resolved_name
FROM marked_edges
WHERE n_links > 1 AND rank_label <> 'family'

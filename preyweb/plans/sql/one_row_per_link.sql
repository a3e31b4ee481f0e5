-- uses: marked_edges
SELECT rank_label, prey_id, prey_name, resolved_id, resolved_name,
       pred_id, pred_name, rank_id, rank_name
FROM marked_edges
WHERE n_links = 1 AND rank_label <> 'family'
QUALIFY row_number() OVER (
    PARTITION BY rank_label, prey_id, prey_name, resolved_id, resolved_name
    ORDER BY pred_id, pred_name NULLS FIRST, rank_id NULLS FIRST, rank_name
) = 1

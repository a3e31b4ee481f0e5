-- uses: trophic_edges, term_taxa
SELECT prey_id, prey_name, taxon_id AS pred_id, taxon_name AS pred_name
FROM trophic_edges e
JOIN term_taxa
  ON e.pred_id IS NOT DISTINCT FROM term_id AND e.pred_name IS NOT DISTINCT FROM term_name

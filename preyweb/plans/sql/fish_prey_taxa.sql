-- The fishes' edges with each cache row of the prey, or with nulls once.
-- uses: fish_edges, term_taxa
SELECT * EXCLUDE (term_id, term_name)
FROM fish_edges
LEFT JOIN term_taxa
  ON prey_id IS NOT DISTINCT FROM term_id AND prey_name IS NOT DISTINCT FROM term_name

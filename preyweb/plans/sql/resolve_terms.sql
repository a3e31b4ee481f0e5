-- uses: terms, term_taxa
SELECT t.term_id, t.term_name, if(taxon_id IS NULL, 'NONE', 'SAME_AS') AS relation,
       taxon_id AS resolved_id, taxon_name AS resolved_name, taxon_rank AS resolved_rank,
       path_names, path_ids, path_ranks
FROM terms t
LEFT JOIN term_taxa m
  ON t.term_id IS NOT DISTINCT FROM m.term_id AND t.term_name IS NOT DISTINCT FROM m.term_name

-- uses: build_interaction_table, interaction_labels, trophic_edges, resolve_predators
-- uses: unmatched_prey, prey_hierarchy, prey_category_matrix, resolve_prey_rank
-- uses: prey_links, likely_homonyms, remove_homonyms, apply_aliases
-- uses: prey_rank_frequency, majority_ranks, minority_ranks, predator_ranks
-- uses: diet_breadth_order, diet_breadth_class
WITH ranks(label) AS (VALUES ('order'), ('class'))
SELECT 'build_interaction_table' AS output_name, 'none' AS rank_label, count(*) AS n_rows
FROM build_interaction_table
UNION ALL SELECT 'interaction_labels', 'none', count(*) FROM interaction_labels
UNION ALL SELECT 'trophic_edges', 'none', count(*) FROM trophic_edges
UNION ALL SELECT 'resolve_predators', 'none', count(*) FROM resolve_predators
UNION ALL SELECT 'unmatched_prey', 'none', count(*) FROM unmatched_prey
UNION ALL SELECT 'prey_hierarchy', 'none', count(*) FROM prey_hierarchy
UNION ALL SELECT 'prey_category_matrix', 'none', count(*) FROM prey_category_matrix
UNION ALL SELECT 'resolve_prey_rank', label, count(rank_label)
          FROM ranks LEFT JOIN resolve_prey_rank ON label = rank_label GROUP BY label
UNION ALL SELECT 'prey_links', label, count(rank_label)
          FROM ranks LEFT JOIN prey_links ON label = rank_label GROUP BY label
UNION ALL SELECT 'likely_homonyms', label, count(rank_label)
          FROM ranks LEFT JOIN likely_homonyms ON label = rank_label GROUP BY label
UNION ALL SELECT 'remove_homonyms', label, count(rank_label)
          FROM ranks LEFT JOIN remove_homonyms ON label = rank_label GROUP BY label
UNION ALL SELECT 'apply_aliases', label, count(rank_label)
          FROM ranks LEFT JOIN apply_aliases ON label = rank_label GROUP BY label
UNION ALL SELECT 'prey_rank_frequency', label, count(rank_label)
          FROM ranks LEFT JOIN prey_rank_frequency ON label = rank_label GROUP BY label
UNION ALL SELECT 'majority_ranks', label, count(rank_label)
          FROM ranks LEFT JOIN majority_ranks ON label = rank_label GROUP BY label
UNION ALL SELECT 'minority_ranks', label, count(rank_label)
          FROM ranks LEFT JOIN minority_ranks ON label = rank_label GROUP BY label
UNION ALL SELECT 'predator_ranks', label, count(rank_label)
          FROM ranks LEFT JOIN predator_ranks ON label = rank_label GROUP BY label
UNION ALL SELECT 'diet_breadth_order', 'order', count(*) FROM diet_breadth_order
UNION ALL SELECT 'diet_breadth_class', 'class', count(*) FROM diet_breadth_class

-- The ranked edges with the number of taxa that their prey has in their scheme.
-- uses: ranked_edges
SELECT *,
       count(DISTINCT (resolved_id, resolved_name)) OVER (
           PARTITION BY rank_label, prey_id, prey_name, split_part(resolved_id, ':', 1)
       ) AS n_links
FROM ranked_edges

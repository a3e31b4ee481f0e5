-- uses: taxa
WITH marked AS (
    SELECT *, split_part(taxon_id, ':', 1) AS scheme,
           count(*) OVER (PARTITION BY taxon_id) AS n_rows,
           count(DISTINCT taxon_id) OVER (PARTITION BY scheme, taxon_name) AS n_namesakes,
           EXISTS (SELECT 1 FROM taxon_map WHERE resolved_id = taxon_id) AS reachable
    FROM taxa
)
SELECT scheme,
       count(DISTINCT taxon_id) AS n_ids,
       count(DISTINCT taxon_id) FILTER (n_rows > 1) AS n_conflicting,
       count(DISTINCT taxon_id) FILTER (path_names IS NULL) AS n_no_path,
       count(DISTINCT taxon_id) FILTER (list_unique([len(names), len(ids), len(labels)]) > 1)
           AS n_uneven,
       count(DISTINCT taxon_id) FILTER (n_namesakes > 1 AND taxon_name IS NOT NULL)
           AS n_shared_name,
       count(DISTINCT taxon_id) FILTER (NOT reachable) AS n_unreachable
FROM marked
GROUP BY ALL

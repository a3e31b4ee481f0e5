-- uses: remove_ambiguous_ids
WITH lineages AS (
    SELECT DISTINCT pred_id, split_part(prey_id, ':', 1) AS scheme,
           regexp_extract_all(prey_path, '[^|\x00-\x20]([^|]*[^|\x00-\x20])?') AS tokens
    FROM remove_ambiguous_ids
    WHERE len(tokens) > 0
), beginnings AS (
    SELECT *, [array_to_string(tokens[:n], '|') FOR n IN range(1, len(tokens) + 1)] AS nodes
    FROM lineages
), distances AS (
    SELECT pred_id, scheme,
           avg(len(a.nodes) + len(b.nodes) - 2 * len(list_intersect(a.nodes, b.nodes))) AS distance
    FROM beginnings AS a JOIN beginnings AS b USING (pred_id, scheme)
    WHERE a.tokens < b.tokens
    GROUP BY ALL
)
SELECT pred_id, scheme, count(*) AS n_lineages,
       len(list_distinct(flatten(list(nodes)))) AS n_nodes, min(distance) AS mean_distance
FROM beginnings LEFT JOIN distances USING (pred_id, scheme)
GROUP BY ALL

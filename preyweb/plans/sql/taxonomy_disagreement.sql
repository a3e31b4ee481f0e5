-- uses: ancestor_at_rank
WITH placings AS (
    SELECT rank_label, taxon_name, split_part(taxon_id, ':', 1) AS scheme, list(rank_name) AS names
    FROM ancestor_at_rank
    WHERE taxon_name IS NOT NULL AND rank_name IS NOT NULL
    GROUP BY ALL
)
SELECT rank_label, a.scheme AS scheme_a, b.scheme AS scheme_b, count(*) AS n_shared,
       count(*) FILTER (NOT list_has_any(a.names, b.names)) AS n_disagree,
       n_disagree / n_shared AS disagree_share
FROM placings a JOIN placings b USING (rank_label, taxon_name)
WHERE a.scheme < b.scheme
GROUP BY rank_label, a.scheme, b.scheme

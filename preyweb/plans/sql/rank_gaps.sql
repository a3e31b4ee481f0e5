-- uses: fish_prey_taxa
WITH ancestors AS (
    SELECT *,
           ids[list_position(labels, rank_label)] IS NOT NULL AS has_id,
           names[list_position(labels, rank_label)] IS NOT NULL AS has_name
    FROM (SELECT *, unnest(['order', 'class']) AS rank_label FROM fish_prey_taxa)
    WHERE taxon_id IS NOT NULL
)
SELECT rank_label, prey_id, prey_name,
       CASE WHEN bool_or(has_name) THEN 'no_id'
            WHEN bool_or(has_id) THEN 'no_name'
            ELSE 'no_ancestor' END AS gap,
       count(DISTINCT pred_id) AS n_fishes
FROM ancestors
GROUP BY ALL
HAVING NOT bool_or(has_id AND has_name)

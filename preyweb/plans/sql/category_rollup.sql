-- uses: flagged_prey, ambiguous_ids, ancestor_at_rank
WITH cells AS (
    UNPIVOT (
        SELECT * EXCLUDE (prey_id, prey_path, id, name, Categories_matched)
        FROM flagged_prey ANTI JOIN ambiguous_ids USING (prey_id)
    ) ON COLUMNS(* EXCLUDE pred_id) INTO NAME category VALUE flag
), lineages AS (
    SELECT taxon_id AS pred_id,
           min(rank_name) FILTER (rank_label = 'class') AS pred_class,
           min(rank_name) FILTER (rank_label = 'order') AS pred_order
    FROM ancestor_at_rank
    GROUP BY ALL
), fishes AS (
    SELECT pred_id, pred_class, pred_order, category, max(flag) AS eats
    FROM cells LEFT JOIN lineages USING (pred_id)
    GROUP BY ALL
), grains AS (
    SELECT 'order' AS grain, pred_class, pred_order, category, eats FROM fishes
    UNION ALL SELECT 'class', pred_class, NULL, category, eats FROM fishes
    UNION ALL SELECT 'all', NULL, NULL, category, eats FROM fishes
)
SELECT grain, pred_class, pred_order, category,
       count(*) AS n_fishes, sum(eats)::BIGINT AS n_eating, avg(eats) AS share
FROM grains
GROUP BY ALL

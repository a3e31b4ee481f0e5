-- uses: marked_edges
WITH ballots AS (
    SELECT DISTINCT pred_id, pred_name, prey_id, prey_name, rank_id, rank_name
    FROM marked_edges
    WHERE n_links = 1 AND rank_label = 'family' AND rank_id IS NOT NULL
), majority AS (
    SELECT DISTINCT rank_name
    FROM (SELECT prey_id, prey_name, rank_name, count(*) AS n FROM ballots GROUP BY ALL)
    QUALIFY row_number() OVER (PARTITION BY prey_id, prey_name ORDER BY n DESC, rank_name) = 1
)
SELECT pred_id, pred_name, count(DISTINCT rank_name) AS n_ranks,
       (SELECT count(*) FROM majority) AS n_ranks_total
FROM ballots SEMI JOIN majority USING (rank_name)
GROUP BY pred_id, pred_name

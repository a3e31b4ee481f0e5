-- uses: one_row_per_link, alias_changes
WITH ballots AS (
    SELECT DISTINCT rank_label,
           coalesce(changed[pred_id], pred_id) AS pred_id,
           coalesce(changed[pred_name], pred_name) AS pred_name,
           coalesce(changed[prey_id], prey_id) AS prey_id,
           coalesce(changed[prey_name], prey_name) AS prey_name,
           coalesce(changed[rank_id], rank_id) AS rank_id,
           coalesce(changed[rank_name], rank_name) AS rank_name
    FROM one_row_per_link LEFT JOIN alias_changes USING (rank_label)
    WHERE rank_id IS NOT NULL
), majority AS (
    SELECT DISTINCT rank_label, rank_name
    FROM (SELECT rank_label, prey_id, prey_name, rank_name, count(*) AS n FROM ballots GROUP BY ALL)
    QUALIFY row_number() OVER (
        PARTITION BY rank_label, prey_id, prey_name ORDER BY n DESC, rank_name
    ) = 1
)
SELECT rank_label, pred_id, pred_name, count(DISTINCT rank_name) AS n_ranks,
       any_value(n_names) AS n_ranks_total
FROM ballots
JOIN (SELECT *, count(*) OVER (PARTITION BY rank_label) AS n_names FROM majority)
USING (rank_label, rank_name)
GROUP BY ALL

-- uses: judged_rows, majority_ranks
SELECT rank_label, pred_id, pred_name,
       count(DISTINCT rank_name) FILTER (rank_name = winning_name) AS n_ranks,
       count(DISTINCT rank_name) AS n_ranks_global,
       any_value(n_names) AS n_ranks_total
FROM judged_rows
JOIN (SELECT *, count(*) OVER (PARTITION BY rank_label) AS n_names FROM majority_ranks)
USING (rank_label, rank_name)
GROUP BY ALL

-- uses: predator_ranks, majority_ranks
SELECT rank_label, pred_id, pred_name, count(*) AS n_ranks, any_value(n_names) AS n_ranks_total
FROM predator_ranks
JOIN (SELECT rank_label, count(*) AS n_names FROM majority_ranks GROUP BY ALL) USING (rank_label)
GROUP BY ALL

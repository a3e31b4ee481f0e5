-- uses: keep_majority_ranks
SELECT DISTINCT rank_label, pred_id, pred_name, rank_name FROM keep_majority_ranks

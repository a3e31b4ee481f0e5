-- The voting rows with the name that won for their prey.
-- uses: voting_rows, rank_winner
SELECT v.*, w.rank_name AS winning_name
FROM voting_rows v
JOIN rank_winner w
  ON v.rank_label = w.rank_label
 AND v.prey_id IS NOT DISTINCT FROM w.prey_id
 AND v.prey_name IS NOT DISTINCT FROM w.prey_name

-- uses: voting_rows, majority_ranks
SELECT * FROM voting_rows SEMI JOIN majority_ranks USING (rank_label, rank_name)

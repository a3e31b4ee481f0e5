-- uses: rank_winner
SELECT DISTINCT rank_label, rank_name FROM rank_winner

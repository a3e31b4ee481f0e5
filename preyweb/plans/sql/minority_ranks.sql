-- uses: rank_votes
SELECT rank_label, rank_name FROM rank_votes GROUP BY ALL HAVING NOT bool_or(won)

-- uses: rank_votes
SELECT rank_label, prey_id, prey_name, rank_name FROM rank_votes WHERE won

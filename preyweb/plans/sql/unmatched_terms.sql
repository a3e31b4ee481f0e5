-- uses: resolve_prey_rank, unmatched_prey
SELECT * FROM resolve_prey_rank WHERE false UNION ALL BY NAME SELECT * FROM unmatched_prey

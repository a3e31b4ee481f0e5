-- uses: resolve_prey_rank
SELECT DISTINCT rank_label, prey_id, prey_name, resolved_id, resolved_name FROM resolve_prey_rank

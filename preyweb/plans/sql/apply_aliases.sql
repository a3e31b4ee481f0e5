-- uses: remove_homonyms, alias_changes
SELECT DISTINCT rank_label,
       coalesce(changed[pred_id], pred_id) AS pred_id,
       coalesce(changed[pred_name], pred_name) AS pred_name,
       coalesce(changed[prey_id], prey_id) AS prey_id,
       coalesce(changed[prey_name], prey_name) AS prey_name,
       coalesce(changed[rank_id], rank_id) AS rank_id,
       coalesce(changed[rank_name], rank_name) AS rank_name
FROM remove_homonyms LEFT JOIN alias_changes USING (rank_label)

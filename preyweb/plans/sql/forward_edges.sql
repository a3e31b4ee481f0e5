-- uses: build_interaction_table
SELECT source_id AS pred_id, source_name AS pred_name,
       target_id AS prey_id, target_name AS prey_name
FROM build_interaction_table
WHERE interaction_type IN ('eats', 'preysOn')

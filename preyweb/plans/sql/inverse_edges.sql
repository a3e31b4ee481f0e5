-- uses: build_interaction_table
SELECT target_id AS pred_id, target_name AS pred_name,
       source_id AS prey_id, source_name AS prey_name
FROM build_interaction_table
WHERE interaction_type IN ('eatenBy', 'preyedUponBy')

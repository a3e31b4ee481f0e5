-- The distinct feeding rows of the export, with their sides named by role.
SELECT record_id, dataset_name, citation, observed_at, indexed_at, latitude, longitude,
       interaction_type IN ('eatenBy', 'preyedUponBy') AS is_inverse,
       nullif(if(is_inverse, target_id, source_id), '') AS pred_id,
       nullif(if(is_inverse, target_name, source_name), '') AS pred_name,
       nullif(if(is_inverse, source_id, target_id), '') AS prey_id,
       nullif(if(is_inverse, source_name, target_name), '') AS prey_name,
       lower(if(is_inverse, target_stage, source_stage)) AS pred_stage
FROM (SELECT DISTINCT * FROM interaction_export)
WHERE interaction_type IN ('eats', 'preysOn', 'eatenBy', 'preyedUponBy')

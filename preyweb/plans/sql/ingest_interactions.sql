SELECT nullif(source_id, '') AS source_id,
       nullif(source_name, '') AS source_name,
       nullif(interaction_type, '') AS interaction_type,
       nullif(target_id, '') AS target_id,
       nullif(target_name, '') AS target_name
FROM interaction_export

SELECT record_id, nullif(source_name, '') AS source_name,
       nullif(interaction_type, '') AS interaction_type,
       nullif(target_name, '') AS target_name, nullif(citation, '') AS citation
FROM interaction_export
WHERE NOT regexp_matches(concat(source_name, interaction_type, target_name, citation), '[\t\r\n]')

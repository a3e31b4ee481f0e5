SELECT DISTINCT nullif(interaction_type, '') AS interaction_type FROM interaction_export

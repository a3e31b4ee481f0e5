-- The distinct terms on either side of the export.
SELECT nullif(source_id, '') AS term_id, nullif(source_name, '') AS term_name
FROM interaction_export
UNION
SELECT nullif(target_id, ''), nullif(target_name, '') FROM interaction_export

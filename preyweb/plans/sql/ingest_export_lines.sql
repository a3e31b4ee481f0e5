-- uses: line_fields
SELECT nullif(f[2], '') AS source_id, nullif(f[3], '') AS source_name,
       nullif(f[13], '') AS interaction_type,
       nullif(f[15], '') AS target_id, nullif(f[16], '') AS target_name
FROM line_fields
WHERE f[1] <> 'record_id' AND len(f) >= 16

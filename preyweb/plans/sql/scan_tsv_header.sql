-- uses: line_fields
SELECT file_id,
       nullif(f[list_position(header, 'source_id')], '') AS source_id,
       nullif(f[list_position(header, 'source_name')], '') AS source_name,
       nullif(f[list_position(header, 'interaction_type')], '') AS interaction_type,
       nullif(f[list_position(header, 'target_id')], '') AS target_id,
       nullif(f[list_position(header, 'target_name')], '') AS target_name
FROM line_fields
JOIN (SELECT file_id, arg_min(f, line_no) AS header FROM line_fields GROUP BY ALL) USING (file_id)
WHERE header[1] = 'record_id' AND f <> header AND len(f) = len(header)

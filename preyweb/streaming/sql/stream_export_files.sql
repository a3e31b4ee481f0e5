-- uses: line_fields
SELECT nullif(f[2], '') AS pred_id, nullif(f[3], '') AS pred_name,
       nullif(f[15], '') AS prey_id, nullif(f[16], '') AS prey_name
FROM line_fields
WHERE len(f) >= 16 AND f[13] IN ('eats', 'preysOn')
UNION
SELECT nullif(f[15], ''), nullif(f[16], ''), nullif(f[2], ''), nullif(f[3], '')
FROM line_fields
WHERE len(f) >= 16 AND f[13] IN ('eatenBy', 'preyedUponBy')

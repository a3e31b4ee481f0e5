-- uses: line_fields
WITH judged AS (
    SELECT file_id, line_no,
           CASE WHEN f = [''] THEN 'blank'
                WHEN f[1] = 'record_id' THEN 'header'
                WHEN len(f) < 16 THEN 'short'
                ELSE 'good' END AS kind,
           CASE WHEN kind <> 'header' THEN 'headerless'
                WHEN f[2] = 'source_id' AND f[3] = 'source_name' AND f[13] = 'interaction_type'
                     AND f[15] = 'target_id' AND f[16] = 'target_name' THEN 'standard'
                ELSE 'shifted' END AS layout
    FROM line_fields
)
SELECT file_id, arg_min(layout, line_no) AS layout, count(*) AS n_lines,
       count(*) FILTER (kind = 'blank') AS n_blank, count(*) FILTER (kind = 'header') AS n_header,
       count(*) FILTER (kind = 'short') AS n_short, count(*) FILTER (kind = 'good') AS n_good
FROM judged
GROUP BY file_id

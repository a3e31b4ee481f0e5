-- uses: build_interaction_table
SELECT row_number() OVER (
           ORDER BY source_id NULLS FIRST, source_name NULLS FIRST, interaction_type NULLS FIRST,
                    target_id NULLS FIRST, target_name NULLS FIRST
       ) AS line_no,
       *
FROM build_interaction_table
WHERE NOT regexp_matches(
    concat(source_id, source_name, interaction_type, target_id, target_name), '[\t\r\n]'
)

SELECT dataset_name, count(*) AS n_records,
       count(*) FILTER (
           regexp_full_match(regexp_replace(interaction_type, '[^A-Za-z]', '', 'g'),
                             'eats|preysOn|eatenBy|preyedUponBy', 'i')
           AND interaction_type NOT IN ('eats', 'preysOn', 'eatenBy', 'preyedUponBy')
       ) AS n_misspelt_type,
       count(*) FILTER (regexp_matches(
           concat(source_id, source_name, interaction_type, target_id, target_name, citation),
           '[\t\r\n]'
       )) AS n_unwritable,
       count(*) FILTER (
           latitude NOT BETWEEN -90 AND 90 OR longitude NOT BETWEEN -180 AND 180
       ) AS n_off_the_globe,
       count(*) FILTER (latitude = 0 AND longitude = 0) AS n_zero_position,
       count(*) FILTER (observed_at > indexed_at) AS n_future_date,
       count(*) FILTER (floor(epoch(observed_at) / 86400) = 0) AS n_placeholder_date
FROM (SELECT DISTINCT * FROM interaction_export)
GROUP BY ALL

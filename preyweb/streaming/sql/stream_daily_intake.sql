SELECT dataset_name, make_timestamp(epoch_us(indexed_at))::DATE AS indexed_day,
       count(*) AS n_records,
       count(*) FILTER (interaction_type IN ('eats', 'preysOn', 'eatenBy', 'preyedUponBy'))
           AS n_feeding,
       count(*) FILTER (
           concat(interaction_type) = ''
           OR concat(source_id, source_name) = ''
           OR concat(target_id, target_name) = ''
       ) AS n_unusable
FROM (SELECT DISTINCT * FROM interaction_export)
GROUP BY ALL

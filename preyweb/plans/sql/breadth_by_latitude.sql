-- uses: oriented_records, term_ids, diet_breadth_order
WITH medians AS (
    SELECT resolved_id, list_sort(list(latitude))[(count(*) + 1) // 2] AS latitude
    FROM oriented_records
    JOIN term_ids
      ON pred_id IS NOT DISTINCT FROM term_id AND pred_name IS NOT DISTINCT FROM term_name
    WHERE latitude BETWEEN -90 AND 90 AND (latitude <> 0 OR longitude IS DISTINCT FROM 0)
    GROUP BY resolved_id
)
SELECT (floor(latitude / 10) * 10)::INT AS band, count(*) AS n_fishes,
       avg(n_ranks) AS mean_ranks, max(n_ranks) AS max_ranks
FROM diet_breadth_order LEFT JOIN medians ON pred_id = resolved_id
GROUP BY ALL

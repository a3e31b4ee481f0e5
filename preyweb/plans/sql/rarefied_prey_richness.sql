-- uses: link_records
WITH totals AS (
    SELECT pred_name, n_records AS n, sum(n_records) OVER (PARTITION BY pred_name)::BIGINT AS n_all
    FROM link_records
)
SELECT pred_name, n_all AS n_records, count(*) AS n_prey,
       sum(1 - list_product([greatest(n_all - n - i, 0) / (n_all - i) FOR i IN range(20)]))
           AS expected_prey
FROM totals
WHERE n_all >= 20
GROUP BY pred_name, n_all

-- uses: feeding_records
WITH dated AS (
    SELECT pred_name, prey_name, year(make_timestamp(epoch_us(observed_at)))::INT AS observed_year,
           min(observed_year) OVER (PARTITION BY pred_name, prey_name) AS first_year
    FROM feeding_records
    WHERE observed_at <= indexed_at
), years AS (
    SELECT pred_name, observed_year, count(*) AS n_records,
           count(DISTINCT prey_name) FILTER (observed_year = first_year) AS n_new_prey
    FROM dated
    GROUP BY ALL
)
SELECT *,
       sum(n_new_prey) OVER (PARTITION BY pred_name ORDER BY observed_year)::BIGINT AS n_known_prey
FROM years

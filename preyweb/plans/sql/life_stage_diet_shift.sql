-- uses: feeding_records
WITH links AS (
    SELECT pred_name, prey_name,
           count(*) FILTER (pred_stage IN ('juvenile', 'larva')) AS young,
           count(*) FILTER (pred_stage = 'adult') AS adult
    FROM feeding_records
    GROUP BY ALL
), totals AS (
    SELECT *, sum(young) OVER diet::BIGINT AS n_young, sum(adult) OVER diet::BIGINT AS n_adult
    FROM links
    WINDOW diet AS (PARTITION BY pred_name)
)
SELECT pred_name, n_young, n_adult, count(*) FILTER (young > 0 AND adult > 0) AS n_shared_prey,
       sum(least(young / n_young, adult / n_adult)) AS overlap
FROM totals
WHERE n_young > 0 AND n_adult > 0
GROUP BY ALL

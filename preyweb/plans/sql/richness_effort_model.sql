-- uses: link_records
WITH predators AS (
    SELECT pred_name, sum(n_records)::BIGINT AS n_records, count(*) AS n_prey
    FROM link_records
    GROUP BY ALL
), fitted AS (
    SELECT *,
           if(count(DISTINCT n_records) OVER () = 1, 0,
              regr_slope(ln(n_prey), ln(n_records)) OVER ()) AS slope,
           avg(ln(n_prey)) OVER () - slope * avg(ln(n_records)) OVER () AS intercept
    FROM predators
)
SELECT pred_name, n_records, n_prey, slope, exp(intercept + slope * ln(n_records)) AS expected_prey,
       n_prey / expected_prey AS generalism
FROM fitted

-- Every two predators that share a prey, with the size of the shorter diet.
-- uses: food_web_links
WITH diets AS (SELECT *, count(*) OVER (PARTITION BY pred_name) AS n FROM food_web_links)
SELECT a.pred_name AS pred_a, b.pred_name AS pred_b, count(*) AS n_shared,
       count(*) / (a.n + b.n - count(*)) AS jaccard, least(a.n, b.n) AS n_shorter
FROM diets a JOIN diets b USING (prey_name)
WHERE a.pred_name < b.pred_name
GROUP BY a.pred_name, b.pred_name, a.n, b.n

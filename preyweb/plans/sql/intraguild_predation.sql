-- uses: food_web_links
SELECT link.pred_name, link.prey_name, count(*) AS n_shared,
       count(*) / any_value(of_prey.n) AS shared_fraction
FROM food_web_links link
JOIN (SELECT *, count(*) OVER (PARTITION BY pred_name) AS n FROM food_web_links) of_prey
  ON of_prey.pred_name = link.prey_name
JOIN food_web_links of_pred
  ON of_pred.pred_name = link.pred_name AND of_pred.prey_name = of_prey.prey_name
GROUP BY ALL

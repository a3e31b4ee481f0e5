-- uses: food_web_links
WITH RECURSIVE names AS (
    SELECT pred_name AS taxon_name FROM food_web_links UNION SELECT prey_name FROM food_web_links
), reached(taxon_name, depth, basal_name) USING KEY (taxon_name) AS (
    SELECT taxon_name, 0, taxon_name
    FROM names
    WHERE taxon_name NOT IN (SELECT pred_name FROM food_web_links)
    UNION ALL
    SELECT pred_name, min(depth) + 1, min(basal_name)
    FROM reached JOIN food_web_links ON taxon_name = prey_name
    WHERE pred_name NOT IN (SELECT taxon_name FROM recurring.reached)
    GROUP BY pred_name
)
SELECT * FROM names LEFT JOIN reached USING (taxon_name)

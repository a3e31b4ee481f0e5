-- uses: food_web_links
WITH RECURSIVE inner_links AS (
    SELECT * FROM food_web_links
    WHERE pred_name IN (SELECT prey_name FROM food_web_links)
      AND prey_name IN (SELECT pred_name FROM food_web_links)
), reach(a, b) AS (
    SELECT * FROM inner_links
    UNION
    SELECT a, prey_name FROM reach JOIN inner_links ON b = pred_name
)
SELECT there.a AS taxon_name, min(there.b) AS loop_name, count(*) AS loop_size
FROM reach there JOIN reach back ON there.a = back.b AND there.b = back.a
GROUP BY ALL

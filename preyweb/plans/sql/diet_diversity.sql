-- uses: judged_rows
WITH prey AS (
    SELECT DISTINCT rank_label, pred_id, pred_name, prey_id, prey_name, winning_name
    FROM judged_rows
), shares AS (
    SELECT *, n / sum(n) OVER (PARTITION BY rank_label, pred_id, pred_name) AS p
    FROM (SELECT rank_label, pred_id, pred_name, winning_name, count(*) AS n FROM prey GROUP BY ALL)
)
SELECT rank_label, pred_id, pred_name, sum(n)::BIGINT AS n_prey, count(*) AS n_ranks,
       sum(p * ln(1 / p)) AS shannon, 1 / sum(p * p) AS levins,
       first(winning_name ORDER BY n DESC, winning_name) AS main_rank_name
FROM shares
GROUP BY ALL

-- uses: link_records
SELECT pred_name,
       row_number() OVER (PARTITION BY pred_name ORDER BY n_records DESC, prey_name)::INT AS place,
       prey_name, n_records, n_records / sum(n_records) OVER (PARTITION BY pred_name) AS share
FROM link_records
QUALIFY place <= 5

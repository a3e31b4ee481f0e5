-- uses: prey_hierarchy
SELECT DISTINCT prey_id
FROM (SELECT DISTINCT prey_id, prey_name FROM prey_hierarchy)
QUALIFY count(*) OVER (PARTITION BY prey_name, split_part(prey_id, ':', 1)) > 1

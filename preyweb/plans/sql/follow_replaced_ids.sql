-- uses: latest_revisions
WITH RECURSIVE replacements AS (
    SELECT taxon_id, nullif(replaced_by, '') AS successor
    FROM latest_revisions
    WHERE change_kind = 'replace'
), walks(taxon_id, reached, passed) AS (
    SELECT taxon_id, successor, [taxon_id] FROM replacements
    UNION ALL
    SELECT w.taxon_id, r.successor, list_append(passed, reached)
    FROM walks w JOIN replacements r ON reached = r.taxon_id
    WHERE NOT list_contains(passed, reached)
)
SELECT w.taxon_id,
       CASE WHEN reached IS NULL THEN 'broken'
            WHEN list_contains(passed, reached) THEN 'loop'
            WHEN change_kind = 'delete' THEN 'deleted'
            ELSE 'current' END AS status,
       if(status IN ('loop', 'broken'), NULL, reached) AS final_id,
       if(status IN ('loop', 'broken'), NULL, len(passed))::INT AS n_hops
FROM walks w LEFT JOIN latest_revisions l ON reached = l.taxon_id
QUALIFY row_number() OVER (PARTITION BY w.taxon_id ORDER BY len(passed) DESC) = 1

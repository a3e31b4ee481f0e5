-- uses: latest_revisions
SELECT DISTINCT nullif(COLUMNS(*), '')
FROM (
    SELECT * FROM taxon_cache ANTI JOIN latest_revisions USING (taxon_id) WHERE taxon_id <> ''
    UNION ALL
    SELECT taxon_id, taxon_name, taxon_rank, path_names, path_ids, path_ranks
    FROM latest_revisions
    WHERE change_kind = 'put'
)

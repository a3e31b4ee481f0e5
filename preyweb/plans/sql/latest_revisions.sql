-- The one valid revision that counts for each id.
SELECT * FROM taxon_revisions
WHERE taxon_id <> '' AND change_kind IN ('put', 'delete', 'replace')
QUALIFY row_number() OVER (PARTITION BY taxon_id ORDER BY revised_at DESC, revision_id DESC) = 1

-- Every term of the export with each cache row that it matches.
-- uses: term_ids, taxa
SELECT term_id, term_name, taxa.* FROM term_ids JOIN taxa ON resolved_id = taxon_id

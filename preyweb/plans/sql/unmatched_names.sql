-- The distinct names of the terms that resolve to nothing.
-- uses: resolve_terms
SELECT DISTINCT term_name FROM resolve_terms WHERE relation = 'NONE' AND term_name IS NOT NULL

-- uses: unmatched_names, cap_links
WITH corrections AS (
    SELECT written_name AS term_name, min(corrected_name) AS corrected
    FROM name_corrections
    WHERE corrected_name <> ''
    GROUP BY ALL
    HAVING count(DISTINCT corrected_name) = 1
), pieces AS (
    SELECT term_name, string_split(replace(term_name, chr(160), ' '), ' ') AS pieces,
           (SELECT coalesce(list(lower(word)), []) FROM non_taxon_words) AS unwanted
    FROM unmatched_names
), repaired AS (
    SELECT term_name,
           coalesce(corrected, nullif(array_to_string(
               [p FOR p IN pieces IF p <> '' AND NOT list_contains(unwanted, lower(p))], ' '
           ), '')) AS new_name,
           if(corrected IS NULL, 'cleaning', 'correction') AS method
    FROM pieces LEFT JOIN corrections USING (term_name)
)
SELECT *, (SELECT count(*) FROM cap_links WHERE key_kind = 'name' AND key_text = new_name) AS n_ids
FROM repaired

-- uses: prey_category_matrix
WITH lines AS (
    SELECT id, name, concat_ws(chr(9), UNPACK(coalesce(COLUMNS(*)::VARCHAR, ''))) AS line_text
    FROM prey_category_matrix
    WHERE NOT regexp_matches(coalesce(name, ''), '[\t\r\n]')
), one_row AS (
    SELECT any_value(COLUMNS(*)) FROM prey_category_matrix
)
SELECT 1::BIGINT AS line_no, concat_ws(chr(9), UNPACK(alias(COLUMNS(*)))) AS line_text FROM one_row
UNION ALL
SELECT 1 + row_number() OVER (ORDER BY id NULLS FIRST, name NULLS FIRST), line_text FROM lines

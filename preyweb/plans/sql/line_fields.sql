-- The export lines split into their fields.
SELECT *, string_split(regexp_replace(line_text, '\r$', ''), chr(9)) AS f FROM export_lines

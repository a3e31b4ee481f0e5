-- uses: aliased_values
SELECT * FROM aliased_values WHERE new_value <> old_value

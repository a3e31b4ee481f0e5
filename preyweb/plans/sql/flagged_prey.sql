-- The rows of the prey hierarchy with their species code and their category flags.
-- uses: prey_hierarchy, category_flags
SELECT pred_id, prey_id, prey_path,
       if(regexp_full_match(replace(pred_id, 'FBC:FB:SpecCode:', ''), '[+-]?[0-9]+'),
          try_cast(replace(pred_id, 'FBC:FB:SpecCode:', '') AS INT), NULL) AS id,
       pred_name AS name,
       category_flags.* EXCLUDE (taxon_id, path_names)
FROM prey_hierarchy
JOIN category_flags ON prey_id = taxon_id AND prey_path IS NOT DISTINCT FROM path_names

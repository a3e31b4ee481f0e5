-- uses: taxa
WITH tested AS (
    SELECT taxon_id, path_names,
           list_contains(t, 'Anthozoa') AS Anthozoa,
           list_contains(t, 'Cnidaria') AND NOT Anthozoa AS Cnidaria_other,
           list_contains(t, 'Polychaeta') AS Polychaeta,
           list_contains(t, 'Clitellata') AS Clitellata,
           list_contains(t, 'Annelida') AND NOT (Polychaeta OR Clitellata) AS Annelida_other,
           list_contains(t, 'Polyplacophora') AS Polyplacophora,
           list_contains(t, 'Bivalvia') AS Bivalvia,
           list_contains(t, 'Gastropoda') AS Gastropoda,
           list_contains(t, 'Cephalopoda') AS Cephalopoda,
           list_contains(t, 'Mollusca')
               AND NOT (Clitellata OR Bivalvia OR Gastropoda OR Cephalopoda) AS Mollusca_other,
           list_contains(t, 'Brachiopoda') AS Brachiopoda,
           list_contains(t, 'Ostracoda') AS Ostracoda,
           list_contains(t, 'Maxillopoda') AS Maxillopoda,
           list_contains(t, 'Malacostraca') AS Malacostraca,
           list_contains(t, 'Insecta') AS Insecta,
           list_contains(t, 'Arthropoda')
               AND NOT (Brachiopoda OR Ostracoda OR Maxillopoda OR Malacostraca OR Insecta)
               AS Arthropoda_other,
           list_contains(t, 'Ophiuroidea') AS Ophiuroidea,
           list_contains(t, 'Echinoidea') AS Echinoidea,
           list_contains(t, 'Holothuroidea') AS Holothuroidea,
           list_contains(t, 'Echinodermata')
               AND NOT (Ophiuroidea OR Echinoidea OR Holothuroidea) AS Echinodermata_other,
           list_contains(t, 'Actinopterygii') AS Actinopterygii,
           list_contains(t, 'Chondrichthyes') AS Chondrichthyes,
           list_contains(t, 'Amphibia') AS Amphibia,
           list_contains(t, 'Reptilia') AS Reptilia,
           list_contains(t, 'Aves') AS Aves,
           list_contains(t, 'Mammalia') AS Mammalia,
           list_contains(t, 'Chordata')
               AND NOT (Actinopterygii OR Chondrichthyes OR Amphibia OR Reptilia
                        OR Aves OR Mammalia) AS Chordata_other,
           list_contains(t, 'Animalia') AND NOT list_has_any(
               t, ['Cnidaria', 'Annelida', 'Mollusca', 'Arthropoda', 'Echinodermata', 'Chordata']
           ) AS Animalia_other,
           list_contains(t, 'Plantae') AS Plantae
    FROM (SELECT DISTINCT taxon_id, path_names, coalesce(names, []) AS t FROM taxa)
), flags AS (
    SELECT taxon_id, path_names, COLUMNS(* EXCLUDE (taxon_id, path_names))::INT FROM tested
)
SELECT *, list_sum([*COLUMNS(* EXCLUDE (taxon_id, path_names))])::INT AS Categories_matched
FROM flags

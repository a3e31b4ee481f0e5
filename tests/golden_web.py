"""A synthetic food web that is small enough to verify by hand."""

from tests.support import make_export_records

FISH_A = ("FBC:FB:SpecCode:2", "Fish a")
FISH_B = ("FBC:FB:SpecCode:10", "Fish b")
FISH_C = ("FBC:FB:SpecCode:30", "Fish c")

INTERACTIONS = [
    ("S:1", "Fish a", "eats", "P:1", "krill"),
    ("S:1", "Fish a", "eats", "P:1", "krill"),
    ("P:1", "krill", "eatenBy", "S:1", "Fish a"),
    ("S:2", "Fish b", "preysOn", "P:1", "krill"),
    ("P:2", "crab", "preyedUponBy", "S:2", "Fish b"),
    ("S:1", "Fish a", "eats", "P:3", "chiton"),
    ("S:2", "Fish b", "eats", "P:4", "Veneridae"),
    ("S:2", "Fish b", "eats", None, "Morus"),
    ("S:1", "Fish a", "eats", "P:6", "worm"),
    ("S:1", "Fish a", "eats", "P:7", "nut clam"),
    ("S:3", "Fish c", "eats", None, "detritus"),
    ("S:4", "Seal", "eats", "P:2", "crab"),
    ("P:6", "worm", "parasiteOf", "S:2", "Fish b"),
]

TAXON_MAP = [
    ("S:1", "Fish a", FISH_A[0]),
    ("S:1", "Fish a", "X:1"),
    ("S:2", "Fish b", FISH_B[0]),
    ("S:3", "Fish c", FISH_C[0]),
    ("S:4", "Seal", "X:2"),
    ("P:1", "krill", "X:10"),
    ("P:1", "krill", "Y:10"),
    ("P:1", "krill", "Z:10"),
    ("P:2", "crab", "X:11"),
    ("P:3", "chiton", "X:12"),
    ("P:3", "chiton", "Y:12"),
    ("P:4", "Veneridae", "X:13"),
    (None, "Morus", "X:14"),
    (None, "Morus", "X:15"),
    (None, "Morus", "Y:14"),
    ("P:6", "worm", "X:16"),
    ("P:7", "nut clam", "Y:17"),
]


def make_taxon(
    taxon_id: str, name: str | None, path: str, class_id: str, order_id: str
) -> tuple:
    """Build a taxon cache row with a lineage from kingdom to order."""
    return (
        taxon_id,
        name,
        "genus",
        path,
        f"||{class_id}|{order_id}",
        "kingdom|phylum|class|order",
    )


TAXON_CACHE = [
    (*FISH_A, "species"),
    (*FISH_B, "species"),
    (*FISH_C, "species"),
    ("X:1", "Fish a", "species"),
    ("X:2", "Seal", "species"),
    make_taxon(
        "X:10",
        "krill",
        "Animalia | Arthropoda | Malacostraca | Euphausiacea",
        "X:c1",
        "X:o1",
    ),
    make_taxon(
        "Y:10", "krill", "Animalia|Arthropoda|Malacostraca|Euphausiacea", "Y:c1", "Y:o1"
    ),
    make_taxon(
        "Z:10", "krill", "Animalia|Arthropoda|Malacostraca|Decapoda", "Z:c1", "Z:o2"
    ),
    make_taxon(
        "X:11", "crab", "Animalia|Arthropoda|Malacostraca|Decapoda", "X:c1", "X:o2"
    ),
    make_taxon(
        "X:12", "chiton", "Animalia|Mollusca|Polyplacophora|Chitonida", "X:c2", "X:o3"
    ),
    make_taxon(
        "Y:12", "chiton", "Animalia|Mollusca|Polyplacophora|Neoloricata", "Y:c2", "Y:o4"
    ),
    make_taxon(
        "X:13", "Veneridae", "Animalia|Mollusca|Bivalvia|Venerida", "X:c3", "X:o5"
    ),
    make_taxon("X:14", "Morus", "Animalia|Chordata|Aves|Suliformes", "X:c4", "X:o6"),
    make_taxon(
        "X:15", "Morus", "Plantae|Tracheophyta|Magnoliopsida|Rosales", "X:c5", "X:o7"
    ),
    make_taxon("Y:14", "Morus", "Animalia|Chordata|Aves|Suliformes", "Y:c4", "Y:o6"),
    ("X:16", "worm", "phylum", "Animalia|Annelida", "|X:16", "kingdom|phylum"),
    make_taxon("Y:17", "nut clam", "Animalia|Mollusca|Bivalvia|Nuculanida", "Y:c3", ""),
]

TABLES = {
    "interaction_export": make_export_records(INTERACTIONS),
    "taxon_map": TAXON_MAP,
    "taxon_cache": TAXON_CACHE,
}

"""Generate small random input tables covering the edge cases that the jobs must handle.

All names, ids and citations are synthetic, and many are intentionally malformed.
"""

from datetime import UTC, datetime, timedelta
from random import Random

from preyweb.sources.schemas import INPUT_SCHEMAS

MISSING_VALUES = [None, ""]

SPECIES_CODES = [2, 10, "+10", -3, " 7", "x", 2**31, *range(20, 30)]
FISH_IDS = [f"FBC:FB:SpecCode:{code}" for code in SPECIES_CODES]
TAXON_IDS = [
    *FISH_IDS,
    *(f"{scheme}:{i}" for scheme in "AXY" for i in range(25)),
    *("FBC:INV:1", "nocolon", "https://taxa.example/1", "X:Venerida"),
]
PROVIDED_IDS = [f"P:{i}" for i in range(25)]
PREDATOR_NAMES = [f"Piscis {letter}" for letter in "abcdefghij"] + [
    "Lucinidae hunter",
    "Tab\tfish",
]
PREY_NAMES = [
    *(f"Praeda {letter}" for letter in "abcdefghijkl"),
    *(
        "Veneridae",
        "Veneroidae",
        "Nuculanidae",
        "Nuculidae",
        "Actinopteri",
        "Actinopterygii",
    ),
    *(
        "vague",
        "NULL",
        "SAME_AS",
        '"quoted',
        "back\\",
        " padded ",
        "two\nlines",
        "return\r",
    ),
    *(
        "Praeda a sp.",
        "Unidentified\N{NO-BREAK SPACE} Praeda b",
        "\N{BYTE ORDER MARK}marked",
    ),
    *(
        "Pr\N{LATIN SMALL LETTER AE}da c",
        "Praede\N{COMBINING ACUTE ACCENT} d",
        "Taxon \N{FISH}",
    ),
]
LINEAGES = [
    ("Animalia", "Mollusca", "Bivalvia", "Venerida", "Veneridae"),
    ("Animalia", "Mollusca", "Bivalvia", "Veneroida", "Veneridae"),
    ("Animalia", "Mollusca", "Bivalvia", "Nuculanida", "Nuculanidae"),
    ("Animalia", "Mollusca", "Polyplacophora", "Chitonida", "Chitonidae"),
    ("Animalia", "Arthropoda", "Malacostraca", "Mysidacea", "Mysidae"),
    ("Animalia", "Arthropoda", "Malacostraca", "decapoda", "Cancridae"),
    ("Animalia", "Chordata", "Actinopteri", "Gadiformes", "Gadidae"),
    ("Animalia", "Chordata", "Actinopterygii", "Clupeiformes", "Clupeidae"),
    ("Animalia", "Brachiopoda", "Lingulata", "Lingulida", "Lingulidae"),
    ("Plantae", "Tracheophyta", "Liliopsida", "Alismatales", "Zosteraceae"),
    ("Fungi", "Ascomycota", "Aves\N{NO-BREAK SPACE}", "Tab\tales", "Pezizaceae"),
]
RANKS = ("kingdom", "phylum", "class", "order", "family")
INTERACTION_TYPES = [
    *4 * ["eats"],
    "preysOn",
    "eatenBy",
    "preyedUponBy",
    "Eats",
    "eats ",
    "hostOf",
    *MISSING_VALUES,
]
BASE_TIMESTAMP = datetime(2024, 1, 1, tzinfo=UTC)


def generate_tables(seed: int = 13) -> dict[str, list]:
    rng = Random(seed)
    export_records = _add_duplicates(
        rng, [_generate_export_record(rng, record_id) for record_id in range(900)]
    )
    return {
        "interaction_export": export_records,
        "export_lines": _generate_export_lines(rng, export_records),
        "taxon_map": _add_duplicates(rng, _generate_term_map(rng)),
        "taxon_cache": _add_duplicates(rng, _generate_taxon_cache(rng)),
        "taxon_revisions": _add_duplicates(
            rng, [_generate_revision(rng, revision_id) for revision_id in range(70)]
        ),
        "name_corrections": [
            ("NULL", "Praeda a"),
            ("NULL", "Praeda a"),
            ("NULL", ""),
            ("back\\", "Praeda b"),
            ("back\\", "Praeda c"),
            (" padded ", "vague"),
            ("SAME_AS", None),
            (None, "Praeda d"),
        ],
        "non_taxon_words": [("sp.",), ("SP.",), ("unidentified",), ("same_as",)],
        "category_rules": [
            (1, "plain", "Bivalvia", None, None),
            (2, "plain", "Plantae", [None], []),
            (3, "rest", "Other animals", ["Animalia", "Animalia"], ["Mollusca", None]),
            (4, "rest", "Mollusca", [], ["Bivalvia"]),
            (5, "rest", "Both", ["Chordata", "Fungi"], ["Chordata"]),
            (6, "plain", "", [], []),
        ],
    }


def _add_duplicates(rng: Random, rows: list) -> list:
    rows = rows + rng.choices(rows, k=len(rows) // 8)
    rng.shuffle(rows)
    return rows


def _maybe_replace(
    rng: Random, value: object, replacements: list = MISSING_VALUES
) -> object:
    return value if rng.random() < 0.88 else rng.choice(replacements)


def _generate_export_record(rng: Random, record_id: int) -> dict:
    interaction_type = rng.choice(INTERACTION_TYPES)
    names = [_maybe_replace(rng, rng.choice(PREDATOR_NAMES), PREY_NAMES[:4])]
    names.append(_maybe_replace(rng, rng.choice(PREY_NAMES), PREDATOR_NAMES[:6]))
    row = {
        "record_id": record_id,
        "interaction_type": interaction_type,
        "observed_at": _maybe_replace(
            rng, BASE_TIMESTAMP - timedelta(365 * rng.randrange(5)), [None]
        ),
        "indexed_at": BASE_TIMESTAMP + timedelta(hours=6 * rng.randint(-5, 5)),
        "latitude": _maybe_replace(
            rng, rng.uniform(-90, 90), [None, 0.0, 90.0, -90.0, 120.0]
        ),
        "longitude": rng.choice([None, 0.0, 10.0]),
        "citation": rng.choice(
            [*MISSING_VALUES, "Doe 1999", ' "Roe" \\', "a\tb", "c\r\nd", "NULL"]
        ),
        "dataset_name": rng.choice(["large", "large", "large", "small", "tiny"]),
    }
    is_inverse = interaction_type in ("eatenBy", "preyedUponBy")
    for side, name in zip(
        ("source", "target"), reversed(names) if is_inverse else names
    ):
        row[f"{side}_id"] = rng.choice(
            [*MISSING_VALUES, "LOCAL:1", rng.choice(PROVIDED_IDS)]
        )
        row[f"{side}_name"] = _maybe_replace(rng, name)
        row[f"{side}_stage"] = rng.choice(
            [None, "adult", "ADULT", "Juvenile", "larva", "egg"]
        )
    return row


def _generate_term_map(rng: Random) -> list[tuple]:
    def generate_mappings(name: str, taxon_ids: list[str]) -> list[tuple]:
        return [
            (
                _maybe_replace(rng, rng.choice(PROVIDED_IDS[1:20])),
                _maybe_replace(rng, name),
                _maybe_replace(rng, taxon_id, [*MISSING_VALUES, "X:gone"]),
            )
            for taxon_id in rng.choices(taxon_ids, k=rng.randint(2, 3))
        ]

    return [
        *(
            mapping
            for name in PREDATOR_NAMES
            for mapping in generate_mappings(name, FISH_IDS)
        ),
        *(
            mapping
            for name in PREY_NAMES[:18]
            for mapping in generate_mappings(name, TAXON_IDS)
        ),
        *((None, "vague", f"V:{i}") for i in range(130)),
        (None, "vague", "X:1"),
        (PROVIDED_IDS[0], None, "X:gone"),
        (None, None, "X:2"),
    ]


def _generate_taxon(rng: Random, taxon_id: str | None) -> tuple:
    def generate_path(tokens: list[str], invalid_tokens: list[str]) -> str | None:
        length = _maybe_replace(rng, len(tokens), [1, 3, 4])
        separator = rng.choice(["|", " | ", "\r|\t "])
        return _maybe_replace(
            rng,
            separator.join(
                _maybe_replace(rng, t, invalid_tokens) for t in tokens[:length]
            ),
        )

    lineage = rng.choice(LINEAGES)
    name = _maybe_replace(
        rng, f"Taxon {rng.randrange(40)}", [*MISSING_VALUES, "Lucinida x", "Tab\tname"]
    )
    return (
        taxon_id,
        name,
        _maybe_replace(rng, "species"),
        generate_path(lineage, ["", " "]),
        generate_path([f"{str(taxon_id)[:1]}:{token}" for token in lineage], [""]),
        generate_path(RANKS, ["", "Order", "superorder", "class"]),
    )


def _generate_taxon_cache(rng: Random) -> list[tuple]:
    ambiguous_name_ids = [f"V:{i}" for i in range(128)]
    conflicting_ids = rng.choices(TAXON_IDS, k=15)
    return [
        _generate_taxon(rng, taxon_id)
        for taxon_id in TAXON_IDS
        + conflicting_ids
        + ambiguous_name_ids
        + MISSING_VALUES
    ]


def _generate_revision(rng: Random, revision_id: int) -> tuple:
    ids = [*TAXON_IDS[::3], "NEW:1", "NEW:2"]
    taxon_id, *fields = _generate_taxon(rng, _maybe_replace(rng, rng.choice(ids)))
    operation = _maybe_replace(
        rng, rng.choice(["put", "delete", "replace", "replace"]), [None, "PUT"]
    )
    revised_at = BASE_TIMESTAMP + timedelta(days=rng.randrange(3))
    return (
        revision_id,
        taxon_id,
        operation,
        _maybe_replace(rng, rng.choice(ids)),
        *fields,
        revised_at,
    )


def _generate_export_lines(rng: Random, export_records: list[dict]) -> list[tuple]:
    standard_columns = INPUT_SCHEMAS["interaction_export"].names
    layouts = [
        (standard_columns, True, ""),
        (standard_columns, True, "\r"),
        (standard_columns, False, ""),
        (standard_columns[:16], True, "\r\r"),
        (["record_id", *reversed(standard_columns[1:])], True, ""),
        (["record_id", "target_name", "source_name", "target_name"], True, "\r"),
    ]
    rows = []
    for file_id, (columns, has_header, line_end) in enumerate(layouts):
        header = "\t".join(columns)
        body = [
            "\t".join(
                str(record.get(name) or "").replace("\n", " ") for name in columns
            )
            for record in rng.choices(export_records, k=40)
        ]
        body += [
            "",
            "# comment",
            header,
            body[0],
            body[1][:20],
            body[2] + "\textra",
            "record_id",
        ]
        rng.shuffle(body)
        lines = (
            [header, *body] if has_header else ["\N{BYTE ORDER MARK}" + header, *body]
        )
        rows += [
            (file_id, 3 + index, line + line_end) for index, line in enumerate(lines)
        ]
    rng.shuffle(rows)
    return rows

"""Diet study configuration: feeding interaction types, predators, aliases and prey categories."""

import tomllib
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

Aliases = Sequence[tuple[str, str]]

# The predator is the source of a forward interaction and the target of an inverse one.
FORWARD_TYPES = ("eats", "preysOn")
INVERSE_TYPES = ("eatenBy", "preyedUponBy")

# Taxon ID prefixes for all fish and for fish species, whose IDs end in a numeric code.
FISH_PREFIX = "FBC:FB"
SPECIES_PREFIX = "FBC:FB:SpecCode:"

# Maximum number of taxon IDs that a single term may resolve to.
MAX_LINKS_PER_TERM = 125

# (alternative, accepted) spelling pairs for orders and classes, applied sequentially.
ORDER_ALIASES = (
    ("Anthoathecatae", "Anthoathecata"),
    ("Bdelloidea", "Bdelloida"),
    ("Golfingiida", "Golfingiiformes"),
    ("Lucinida", "Lucinoida"),
    ("Mysidacea", "Mysida"),
    ("Nuculanida", "Nuculida"),
    ("Nuculanoida", "Nuculoida"),
    ("Nuculida", "Nuculoida"),
    ("Thalassionematales", "Thalassiosirales"),
    ("Thalassiophysales", "Thalassiosirales"),
    ("Venerida", "Veneroida"),
    ("Verongiida", "Verongida"),
)
CLASS_ALIASES = (("Actinopteri", "Actinopterygii"),)


@dataclass(frozen=True)
class Category:
    """A prey category matching lineages that contain any of `includes` and none of `excludes`.

    If both are empty, it matches lineages that contain the category name.
    """

    name: str
    includes: tuple[str, ...] = ()
    excludes: tuple[str, ...] = ()

    @property
    def admitted_by(self) -> tuple[str, ...]:
        return self.includes if self.includes or self.excludes else (self.name,)


def remainder_category(taxon: str, *excludes: str) -> Category:
    """Build a catch-all category for members of `taxon` not covered by `excludes`."""
    return Category(f"{taxon}_other", (taxon,), excludes)


# Default prey categories, in matrix column order. Categories can overlap: a chiton matches
# both Polyplacophora and Mollusca_other.
PREY_CATEGORIES = (
    Category("Anthozoa"),
    remainder_category("Cnidaria", "Anthozoa"),
    Category("Polychaeta"),
    Category("Clitellata"),
    remainder_category("Annelida", "Polychaeta", "Clitellata"),
    Category("Polyplacophora"),
    Category("Bivalvia"),
    Category("Gastropoda"),
    Category("Cephalopoda"),
    remainder_category(
        "Mollusca", "Clitellata", "Bivalvia", "Gastropoda", "Cephalopoda"
    ),
    Category("Brachiopoda"),
    Category("Ostracoda"),
    Category("Maxillopoda"),
    Category("Malacostraca"),
    Category("Insecta"),
    remainder_category(
        "Arthropoda",
        "Brachiopoda",
        "Ostracoda",
        "Maxillopoda",
        "Malacostraca",
        "Insecta",
    ),
    Category("Ophiuroidea"),
    Category("Echinoidea"),
    Category("Holothuroidea"),
    remainder_category("Echinodermata", "Ophiuroidea", "Echinoidea", "Holothuroidea"),
    Category("Actinopterygii"),
    Category("Chondrichthyes"),
    Category("Amphibia"),
    Category("Reptilia"),
    Category("Aves"),
    Category("Mammalia"),
    remainder_category(
        "Chordata",
        "Actinopterygii",
        "Chondrichthyes",
        "Amphibia",
        "Reptilia",
        "Aves",
        "Mammalia",
    ),
    remainder_category(
        "Animalia",
        "Cnidaria",
        "Annelida",
        "Mollusca",
        "Arthropoda",
        "Echinodermata",
        "Chordata",
    ),
    Category("Plantae"),
)


@dataclass(frozen=True)
class StudyRules:
    """Configuration for a diet study. Defaults to the fish study.

    Unless `alias_ancestors_only` is set, aliases also replace substrings in predator and prey
    values, so Veneridae becomes Veneroidae. `sorted_files` sorts the link and diet files so that
    releases can be diffed line by line, at the cost of two shuffles per file.
    """

    forward_types: tuple[str, ...] = FORWARD_TYPES
    inverse_types: tuple[str, ...] = INVERSE_TYPES
    predator_prefix: str = FISH_PREFIX
    species_prefix: str = SPECIES_PREFIX
    max_links: int = MAX_LINKS_PER_TERM
    ranks: tuple[str, ...] = ("order", "class")
    aliases: Mapping[str, Aliases] = field(
        default_factory=lambda: {"order": ORDER_ALIASES, "class": CLASS_ALIASES}
    )
    alias_ancestors_only: bool = False
    categories: tuple[Category, ...] = PREY_CATEGORIES
    sorted_files: bool = False

    def __post_init__(self) -> None:
        unique_fields = {
            "feeding types": self.feeding_types,
            "ranks": self.ranks,
            "category names": [category.name for category in self.categories],
        }
        for label, values in unique_fields.items():
            if not values or len(set(values)) < len(values):
                raise ValueError(f"a study needs {label}, and none of them twice")
        if any(len(pair) != 2 for pairs in self.aliases.values() for pair in pairs):
            raise ValueError("an alias is a pair of an old and a new spelling")

    @property
    def feeding_types(self) -> tuple[str, ...]:
        return (*self.forward_types, *self.inverse_types)

    @property
    def aliases_in_use(self) -> dict[str, Aliases]:
        return {
            rank: self.aliases[rank] for rank in self.ranks if self.aliases.get(rank)
        }


FISH_STUDY = StudyRules()


def load_rules(path: str) -> StudyRules:
    """Load `StudyRules` fields from a TOML file, overriding the fish study defaults."""
    with open(path, "rb") as file:
        overrides = _lists_to_tuples(tomllib.load(file))
    for name, value in overrides.items():
        if type(value) is not type(getattr(FISH_STUDY, name, None)):
            raise ValueError(
                f"{path}: {name} is no rule of a study, or is of the wrong type"
            )
    if "categories" in overrides:
        overrides["categories"] = tuple(map(_parse_category, overrides["categories"]))
    return replace(FISH_STUDY, **overrides)


def _parse_category(fields: Any) -> Category:
    match fields:
        case {"name": str(), **lists} if all(
            key in ("includes", "excludes") and isinstance(names, tuple)
            for key, names in lists.items()
        ):
            return Category(**fields)
    raise ValueError(
        f"a category has a name and lists of includes and excludes, unlike {fields}"
    )


def _lists_to_tuples(value: Any) -> Any:
    if isinstance(value, dict):
        return {key: _lists_to_tuples(item) for key, item in value.items()}
    return tuple(map(_lists_to_tuples, value)) if isinstance(value, list) else value

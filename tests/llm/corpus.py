"""Small test corpora. All words, addresses and credentials in these tests are synthetic."""

import re
from itertools import combinations
from random import Random
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "node",
    "count",
    "size",
    "kept",
    "quality",
    "spans",
    "shard",
    "length",
    "host",
    "_block",
)
CONFLICTING_COLUMNS += (
    "steps",
    "groups",
    "code",
    "error",
    "bounds",
    "draw",
    "weight",
    "target",
    "copies",
    "threshold",
    "symbols",
)

# Null, empty and whitespace-only texts, a null id, and a duplicate row.
EDGE_CASE_DOCS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (None, "A text without an id."),
    *[(9004, "Said twice.")] * 2,
]

_SYLLABLES = [
    consonant + vowel
    for consonant in "bdfgklmnprstvz"
    for vowel in ("a", "e", "i", "o", "ü")
]


def generate_words(seed: int, n_words: int) -> list[str]:
    """Generate random words that rarely repeat within a call or across seeds."""
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(3, 6))) for _ in range(n_words)
    ]


def generate_prose(seed: int, n_words: int = 120) -> str:
    """Generate synthetic text with stop words and sentence punctuation to resemble natural language."""
    rng = Random(seed)
    words = [
        rng.choice([word, word, rng.choice(["the", "of", "and", "to", "in"])])
        for word in generate_words(seed, n_words)
    ]
    return " ".join(
        " ".join(words[start : start + 10]).capitalize() + "."
        for start in range(0, n_words, 10)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("extra")))


def documents(spark: SparkSession, rows) -> DataFrame:
    """Build a (doc_id, text) DataFrame in up to three partitions, with extra columns to expose name collisions."""
    return with_conflicting_columns(
        make_df(spark, "doc_id long, text string", rows).coalesce(3)
    )


def folded(text: str | None) -> str:
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def tokenize_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", folded(text))


def reference_connected_components(ids: list[int], has_edge) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, checking all pairs by brute force."""
    components = {node: {node} for node in ids}
    for left, right in combinations(ids, 2):
        if components[left] is not components[right] and has_edge(left, right):
            merged = components[left] | components[right]
            components |= dict.fromkeys(merged, merged)
    return {node: min(component) for node, component in components.items()}

"""Helpers for small test corpora. All texts, names, numbers and credentials are synthetic."""

from __future__ import annotations

import itertools
import random
import re
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that collide with the operators' internal and output columns.
CLASHING_COLUMNS = """key row size node draw block shard epoch score spans pii masked fingerprint first
    document number place cuts evidence notices licenses pieces sketch text0 a.b""".split()

_SCHEMA = pa.schema(
    [
        ("doc_id", pa.int64()),
        ("text", pa.string()),
        ("lang", pa.string()),
        ("source", pa.string()),
    ]
)
_SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing ly sh wh".split(),
    "de": "sch en ei ch ung ge be ver ü ä tz pf keit au ie".split(),
    "ru": "то на ст ов ко ни по ра ен ли ый ть во ер ал".split(),
}


def random_text(rng: random.Random, num_words: int, lang: str = "en") -> str:
    return " ".join(
        "".join(rng.choices(_SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


def apply_random_edits(rng: random.Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = random_text(rng, 1)
    return " ".join(words)


def create_corpus_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from ``(doc_id, text, lang, source)`` tuples (last two fields optional)."""
    table = pa.Table.from_pylist(
        [dict(zip(_SCHEMA.names, row)) for row in rows], _SCHEMA
    )
    return spark.createDataFrame(table).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def edge_case_rows() -> list[tuple]:
    """Return rows with nulls in each column, empty and very long texts, and duplicate rows and IDs."""
    rng = random.Random(0)
    duplicate_row = (-5, random_text(rng, 60), "en", "a")
    return [
        (-1, None, None, None),
        (-2, "", "en", "a"),
        (-3, " \n\t\r\n", "de", ""),
        (-4, "12 + 34 = 46 😀\x00", None, "b"),
        duplicate_row,
        duplicate_row,
        (-5, random_text(rng, 60, "de"), "de", None),
        (None, random_text(rng, 30), "en", "b"),
        (None, None, "en", "b"),
        (-(2**62), random_text(rng, 120_000), "en", "a"),
        (2**62, "x" * 300_000, None, "b"),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(F.lit("mine").alias(name) for name in CLASHING_COLUMNS))


def assert_columns_preserved(
    result_df: DataFrame, replaced: Iterable[str] = ()
) -> None:
    assert len(set(result_df.columns)) == len(result_df.columns)
    first_row = result_df.first()
    assert all(
        first_row[name] == "mine" for name in CLASHING_COLUMNS if name not in replaced
    )


def shingles(text: str | None, shingle_size: int) -> frozenset:
    words = re.findall(rb"[^ \t-\r]+", (text or "").encode().lower())
    starts = range(max(len(words) - shingle_size + 1, bool(words)))
    return frozenset(tuple(words[start : start + shingle_size]) for start in starts)


def find_connected_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[int]:
    parents = list(range(num_nodes))

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        min_root, max_root = sorted(map(find_root, edge))
        parents[max_root] = min_root
    return [find_root(node) for node in range(num_nodes)]


def cluster_by_jaccard(sets: list[frozenset]) -> list[int]:
    """Return the lowest index in each set's cluster, linking by brute force at Jaccard >= 0.8."""
    inverted_index = defaultdict(list)
    for index, values in enumerate(sets):
        for value in values:
            inverted_index[value].append(index)
    posting_lists = set(map(tuple, inverted_index.values()))
    pairs = {
        pair
        for postings in posting_lists
        for pair in itertools.combinations(postings, 2)
    }
    edges = [
        (a, b)
        for a, b in pairs
        if 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])
    ]
    return find_connected_components(len(sets), edges)

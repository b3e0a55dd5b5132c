"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
import string
from collections.abc import Iterable, Mapping
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tablewright.llm.tokens import DEFAULT_VOCABULARY
from tablewright.runtime import create_local_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "word",
    "WORD",
    "  padded  with\n\nblank lines\t",
    "ÉCOLE école İstanbul ΟΔΟΣ.Α straße e\u0301 \u0301e",
    "😀 astral 𝔘𝔫𝔦 no\xa0break\u2028line\x85next\x1cfile",
    "nul\x00byte \x00 \x00\x00",
    "it's <|endoftext|> we're 12345",
    "x" * 20_000,
]

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "count block bucket key range task record spans component group tile value kept start end ids place _key _salt a.b"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def random_text(seed: int, n_words: int, alphabet: str = "ghijklmnop") -> str:
    """Generate random words. Texts from different seeds are unlikely to share even short word n-grams."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 11))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_replacements: int) -> str:
    """Replace ``n_replacements`` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def lower(text: str | None) -> str:
    """Lowercase ASCII letters only, treating null as an empty string."""
    return (text or "").translate(_LOWER)


def words_of(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def corpus(
    spark: SparkSession, texts: Iterable[str | None] | Mapping[int, str | None]
) -> DataFrame:
    """Create a documents DataFrame. IDs start at 0 unless ``texts`` maps IDs to texts."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return create_local_df(spark, rows, "doc_id long, text string")


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's internal columns."""
    return df.select(
        "*", *[F.lit("theirs").alias(name) for name in COLLIDING_COLUMN_NAMES]
    )


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using union-find."""
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parents[high] = low
    return {node: find_root(node) for node in parents}


def get_vocabulary_path(name: str = DEFAULT_VOCABULARY) -> str:
    """Return the path to a public tokenizer vocabulary."""
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_vocabulary_path(name))


def token_ids(
    text: str | None, eos_id: int, vocabulary: str = DEFAULT_VOCABULARY
) -> list[int]:
    """Encode the full text directly with the tokenizer and append the EOS token ID."""
    return [
        *_load_tokenizer(vocabulary).encode(text or "", add_special_tokens=False).ids,
        eos_id,
    ]

"""Fill-in-the-middle (FIM) examples (Bavarian et al. 2022): move a text's middle to its end, delimited by sentinels.

A batch of texts is processed as one byte array. All bytes of a prefix, middle or suffix move by the same shift,
so the shifts are delta-encoded at the split points and a cumulative sum gives each byte's output index.
A single scatter to those indices builds the examples, and a single gather from them restores the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import permutations, product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnLike, any_of, as_column
from tablewright.llm.arrays import (
    to_binary_array,
    get_values_and_offsets,
    slice_batches,
    lengths_to_offsets,
)
from tablewright.llm.corpus import read_corpus_table, prepare_texts
from tablewright.llm.draws import hash_random_ints
from tablewright.llm.words import SLICE_BYTES

SPLIT_UNITS = ("line", "character")

_PREFIX, _MIDDLE, _SUFFIX = range(3)
# Output order of the parts for each form. The plain form has no sentinels.
_PART_ORDER_BY_FORM = {
    "plain": (_PREFIX, _MIDDLE, _SUFFIX),
    "psm": (_PREFIX, _SUFFIX, _MIDDLE),
    "spm": (_SUFFIX, _PREFIX, _MIDDLE),
}
_EXAMPLE_SCHEMA = "doc_id long, text string, form string, n_units long, prefix_chars long, middle_chars long"


@dataclass(frozen=True)
class Sentinels:
    """The tokens that start each part of an example. They must not overlap, to avoid false matches at boundaries."""

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self) -> None:
        has_nesting = any(inner in outer for inner, outer in permutations(self, 2))
        has_overlap = any(
            b.startswith(a[start:])
            for a, b in product(self, repeat=2)
            for start in range(1, len(a))
        )
        if has_nesting or has_overlap:
            raise ValueError("No marker may contain another, or end as one begins.")

    def __iter__(self) -> Iterator[str]:
        return iter((self.prefix, self.middle, self.suffix))


DEFAULT_SENTINELS = Sentinels()


def infilling_report(
    spark: SparkSession,
    data_dir: str,
    *,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
) -> DataFrame:
    """Report each document's FIM split and form, with SHA-256 hashes of the example and of the restored text."""
    examples_df = fill_in_middle(
        read_corpus_table(spark, data_dir), unit, percent, spm_percent, seed
    )
    return examples_df.select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(restore_text("text", "form"), 256).alias("restored_sha256"),
    )


def fill_in_middle(
    docs: DataFrame,
    unit: str = "line",
    percent: int = 100,
    spm_percent: int = 50,
    seed: int = 7,
    markers: Sentinels = DEFAULT_SENTINELS,
) -> DataFrame:
    """Split ``percent`` of the documents at two random unit boundaries and move the middle part to the end.

    A ``unit`` is a ``line`` (including its line feed) or a ``character``. Returns the new ``text`` and ``form`` for
    each ``doc_id``: suffix-prefix-middle (``spm``) for ``spm_percent`` of the split documents, and
    prefix-suffix-middle (``psm``) for the rest. ``n_units`` is the unit count; ``prefix_chars`` and ``middle_chars``
    are part lengths in code points. Sampling is deterministic given the seed and id, and requires no shuffle.

    Texts that are empty, contain a sentinel or are not sampled pass through with form ``plain`` and null lengths.
    Null text is treated as empty. Equal split points give an empty middle. Texts are never truncated, and use about
    twelve bytes of memory per input byte. Ids follow :func:`ensure_unique_ids`, so duplicate rows yield one example.
    Other columns are ignored, and empty input returns no rows.
    """
    if unit not in SPLIT_UNITS:
        raise ValueError(f"Unknown unit {unit!r}; use one of {SPLIT_UNITS}.")
    first_cut, second_cut, sample_rand, form_rand = hash_random_ints("doc_id", seed, 4)
    text = F.col("text")
    is_plain = (
        (text == "")
        | any_of(text.contains(marker) for marker in markers)
        | (sample_rand % 100 >= percent)
    )
    form = (
        F.when(is_plain, "plain")
        .when(form_rand % 100 < spm_percent, "spm")
        .otherwise("psm")
    )

    def build_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_fim_batch(batch, unit, markers)
            for batch in slice_batches(batches, "text", SLICE_BYTES)
        )

    prepared_df = prepare_texts(docs).withColumns(
        {"form": form, "first_cut": first_cut, "second_cut": second_cut}
    )
    return prepared_df.mapInArrow(build_examples, _EXAMPLE_SCHEMA)


def restore_text(
    example: ColumnLike, form: ColumnLike, markers: Sentinels = DEFAULT_SENTINELS
) -> Column:
    """Reconstruct the original text from a :func:`fill_in_middle` example and its form.

    Returns null if either input is null, the form is unknown, or the sentinels or their order do not match the form.
    """

    @F.arrow_udf("string")
    def restore(examples: pa.Array, forms: pa.Array) -> pa.Array:
        batch = pa.record_batch(
            {
                "text": examples.fill_null(""),
                "form": pc.if_else(examples.is_valid(), forms, None),
            }
        )
        texts = [
            _restore_batch(chunk, markers)
            for chunk in slice_batches([batch], "text", SLICE_BYTES)
        ]
        return pa.chunked_array(texts, pa.string()).combine_chunks()

    return restore(as_column(example), as_column(form))


class _ExampleLayout:
    """Byte offsets of each part in a batch of examples. 2-D arrays have one row per text and one column per part."""

    def __init__(
        self, sizes: np.ndarray, forms: np.ndarray, markers: Sentinels
    ) -> None:
        self.sizes = sizes
        self.marker_sizes = _get_sentinel_sizes(forms, markers)
        part_orders = _get_part_orders(forms)
        output_offsets = lengths_to_offsets(
            np.take_along_axis(sizes + self.marker_sizes, part_orders, axis=1).ravel()
        )
        self.example_offsets = output_offsets[::3]
        self.marker_starts = np.empty_like(sizes)
        np.put_along_axis(
            self.marker_starts, part_orders, output_offsets[:-1].reshape(-1, 3), axis=1
        )

    def places(self) -> np.ndarray:
        """Return each text byte's index in the example buffer: its original index plus the shift of its part."""
        starts = lengths_to_offsets(self.sizes.ravel())
        shifts = (self.marker_starts + self.marker_sizes).ravel() - starts[:-1]
        deltas = np.ones(starts[-1] + 1, np.int64)
        deltas[0] = 0
        np.add.at(deltas, starts[:-1], np.diff(shifts, prepend=0))
        return np.cumsum(deltas, out=deltas)[:-1]


def _build_fim_batch(
    batch: pa.RecordBatch, unit: str, markers: Sentinels
) -> pa.RecordBatch:
    data, offsets = get_values_and_offsets(batch["text"])
    forms = _encode_forms(batch["form"]).to_numpy()
    is_continuation = data & 0xC0 == 0x80

    is_unit_start = (
        np.append(True, data == ord("\n"))
        if unit == "line"
        else np.append(~is_continuation, True)
    )
    is_unit_start[offsets] = True
    unit_starts = np.flatnonzero(is_unit_start)
    unit_offsets = np.searchsorted(unit_starts, offsets)
    n_units = np.diff(unit_offsets)
    split_points = np.sort(
        [
            batch[name].to_numpy() % (n_units + 1)
            for name in ("first_cut", "second_cut")
        ],
        axis=0,
    )
    boundaries = np.column_stack(
        [offsets[:-1], *unit_starts[unit_offsets[:-1] + split_points], offsets[1:]]
    )

    layout = _ExampleLayout(np.diff(boundaries), forms, markers)
    examples = np.empty(layout.example_offsets[-1], np.uint8)
    examples[layout.places()] = data
    for starts, marker in zip(
        layout.marker_starts[forms > 0].T, _encode_sentinels(markers), strict=True
    ):
        examples[starts[:, None] + np.arange(len(marker))] = marker

    char_counts = np.diff(
        boundaries - np.searchsorted(np.flatnonzero(is_continuation), boundaries)
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": to_binary_array(examples, layout.example_offsets).view(pa.string()),
            "form": batch["form"],
            "n_units": n_units,
            "prefix_chars": pa.array(char_counts[:, _PREFIX], mask=forms == 0),
            "middle_chars": pa.array(char_counts[:, _MIDDLE], mask=forms == 0),
        }
    )


def _restore_batch(batch: pa.RecordBatch, markers: Sentinels) -> pa.Array:
    form_codes = _encode_forms(batch["form"])
    forms = form_codes.fill_null(0).to_numpy()
    sizes, is_valid = _parse_part_sizes(
        *get_values_and_offsets(batch["text"]), forms, markers
    )
    is_valid &= form_codes.is_valid().to_numpy(zero_copy_only=False)

    examples, _ = get_values_and_offsets(batch["text"].filter(is_valid))
    layout = _ExampleLayout(sizes[is_valid], forms[is_valid], markers)
    texts = to_binary_array(
        examples[layout.places()], lengths_to_offsets(sizes.sum(axis=1) * is_valid)
    )
    return pc.if_else(is_valid, texts.view(pa.string()), None)


def _parse_part_sizes(
    examples: np.ndarray, offsets: np.ndarray, forms: np.ndarray, markers: Sentinels
) -> tuple[np.ndarray, np.ndarray]:
    """Return each example's part sizes in bytes, and a mask of the examples whose sentinels match their form."""
    starts = np.repeat(offsets[:-1, None], 3, axis=1)
    is_valid = np.ones(len(forms), bool)
    for part, marker in enumerate(_encode_sentinels(markers)):
        positions = _find_sentinel_positions(examples, marker)
        row_indices = np.searchsorted(offsets, positions, side="right") - 1
        is_match = (positions + len(marker) <= offsets[row_indices + 1]) & (
            forms[row_indices] > 0
        )
        starts[row_indices[is_match], part] = positions[is_match]
        is_valid &= np.bincount(row_indices[is_match], minlength=len(forms)) == (
            forms > 0
        )

    part_orders = _get_part_orders(forms)
    boundaries = np.column_stack(
        [np.take_along_axis(starts, part_orders, axis=1), offsets[1:]]
    )
    sizes = np.empty_like(starts)
    np.put_along_axis(sizes, part_orders, np.diff(boundaries), axis=1)
    sizes -= _get_sentinel_sizes(forms, markers)
    return sizes, is_valid & (boundaries[:, 0] == offsets[:-1]) & (sizes >= 0).all(
        axis=1
    )


def _find_sentinel_positions(data: np.ndarray, marker: np.ndarray) -> np.ndarray:
    positions = np.flatnonzero(data[: max(len(data) - len(marker) + 1, 0)] == marker[0])
    for offset, byte in enumerate(marker[1:], start=1):
        positions = positions[data[positions + offset] == byte]
    return positions


def _encode_forms(forms: pa.Array) -> pa.Array:
    """Encode form names as integers: 0 for plain, positive for FIM forms, and null for unknown forms."""
    return pc.index_in(forms, pa.array(list(_PART_ORDER_BY_FORM), forms.type))


def _get_part_orders(forms: np.ndarray) -> np.ndarray:
    return np.array(list(_PART_ORDER_BY_FORM.values()))[forms]


def _encode_sentinels(markers: Sentinels) -> list[np.ndarray]:
    return [np.frombuffer(marker.encode(), np.uint8) for marker in markers]


def _get_sentinel_sizes(forms: np.ndarray, markers: Sentinels) -> np.ndarray:
    return np.outer(forms > 0, [len(marker) for marker in _encode_sentinels(markers)])

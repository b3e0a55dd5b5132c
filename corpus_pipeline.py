"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the data directory containing the
quality labels and the benchmark. All stages except the last preserve the input columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewright.llm.corpus import read_corpus_table
from tablewright.llm.credentials import redact_credentials
from tablewright.llm.decontamination import drop_contaminated
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.packing import pack_documents, with_checksums
from tablewright.llm.quality import drop_low_quality
from tablewright.sources.outputs import OutputStore


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are likely low quality or toxic, or that contain no words.

    Null text counts as having no words. A null or missing source or language is treated as a single site, and null
    labels are ignored. Long texts are scored without truncation, duplicate rows count once, extra columns pass
    through, and empty input yields empty output.
    """
    return drop_low_quality(docs, read_corpus_table(spark, sf_dir, "labels"))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the lowest ID in each cluster linked by 5-word shingle similarity >= 0.8.

    Null and empty texts never match and are retained. Long texts are compared without truncation, duplicate rows
    count once, extra columns pass through, and empty input yields empty output.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item, or contain a shorter item in full.

    Null and empty texts are retained, and null and empty benchmark items never match. Long texts are searched without
    truncation, duplicate rows count once, extra columns pass through, and empty input yields empty output.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder without dropping any documents.

    Null and empty texts are unchanged. Long texts are scanned without truncation, duplicate rows count once, extra
    columns pass through, and empty input yields empty output.
    """
    return redact_credentials(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return the document segments with their token IDs.

    Null or empty text produces only the end-of-document token. Long texts span multiple sequences, duplicate rows
    count once, extra columns are ignored, and empty input yields empty output.
    """
    return with_checksums(pack_documents(docs))


STAGES = [
    ("quality_classifier", filter_quality),
    ("minhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scan", redact_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, writing each output under its stage name and reading it back for the next."""
    output_store = OutputStore.of(spark, out_dir, "corpus_pipeline")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        docs = output_store.write(name, stage(spark, docs, sf_dir))
    return docs

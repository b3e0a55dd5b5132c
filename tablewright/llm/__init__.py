"""Corpus preparation for language model training: filtering, deduplication, selection, mixing and packing.

Each module provides a DataFrame operator and a job that applies it to a data directory. The jobs are
exported here. Nothing else in the library depends on this package.
"""

from tablewright.llm.decontamination import benchmark_overlap_report
from tablewright.llm.embedding_dedup import embedding_duplicate_report
from tablewright.llm.infilling import infilling_report
from tablewright.llm.language_model import language_model_scores
from tablewright.llm.mixing import source_mix_report
from tablewright.llm.near_dedup import near_duplicate_report
from tablewright.llm.packing import packed_pieces
from tablewright.llm.quality import quality_report
from tablewright.llm.resampling import resampling_report
from tablewright.llm.sharding import shard_manifest
from tablewright.llm.substring_dedup import repeated_passage_report
from tablewright.llm.token_files import token_file_round_trip

__all__ = [
    "benchmark_overlap_report",
    "embedding_duplicate_report",
    "infilling_report",
    "language_model_scores",
    "near_duplicate_report",
    "packed_pieces",
    "quality_report",
    "repeated_passage_report",
    "resampling_report",
    "shard_manifest",
    "source_mix_report",
    "token_file_round_trip",
]

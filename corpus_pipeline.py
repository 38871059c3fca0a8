"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory containing the
``documents``, ``labels`` and ``benchmark`` tables. Every stage except the last preserves its input columns,
including extra columns of any name. Empty input produces empty output. Each stage's output is checkpointed
before the next stage reads it, so losing an executor never recomputes an earlier stage.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.llm.decontamination import remove_contaminated_spans
from quayside.llm.jobs import read_table
from quayside.llm.language import fit_language_identifier
from quayside.llm.near_duplicates import drop_near_duplicates
from quayside.llm.packing import pack_best_fit, build_packing_items
from quayside.llm.quality import QualityFilter
from quayside.scratch import new_scratch_path, read_or_compute


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or is not confidently identified as a corpus language.

    The model is trained on the documents' ``lang`` column. Rows are not dropped for having a null ``lang``
    or for being duplicates.
    """
    return docs.filter(~fit_language_identifier(docs).identify("text")["rejected"])


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents whose text is null, very short, repetitive or mostly boilerplate. Only ``text`` is checked."""
    return docs.filter(
        QualityFilter.fit(docs, read_table(spark, sf_dir, "labels")).judge("text")[
            "kept"
        ]
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping a single row with the smallest id in each group.

    Rows with no id or no words are never treated as duplicates.
    """
    return drop_near_duplicates(docs)


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages from each document and update ``n_chars``.

    Documents with no clean text left are dropped. Uncontaminated rows, including nulls, are unchanged.
    """
    return remove_contaminated_spans(
        docs, read_table(spark, sf_dir, "benchmark"), length="n_chars"
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a training sequence. Null text yields only an end-of-text token."""
    return pack_best_fit(build_packing_items(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, work_folder: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each as Parquet, by default in a new shared directory.

    Passing the ``work_folder`` of an interrupted run resumes after its last completed stage, so use a
    different directory whenever the input tables or stages change.
    """
    docs = read_table(spark, sf_dir, "documents")
    checkpoint_dir = work_folder or new_scratch_path(spark, "corpus")
    for name, stage in STAGES:
        docs = read_or_compute(
            spark, f"{checkpoint_dir}/{name}", partial(stage, spark, docs, sf_dir)
        )
    return docs

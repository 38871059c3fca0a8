"""Predefined corpus jobs: functions of ``(spark, folder)`` that apply one operator to a whole table.

The folder contains the Parquet tables ``documents`` (doc_id, text, lang, source, n_chars), ``labels`` (doc_id,
quality, toxic) and ``benchmark`` (item_id, text). Jobs that train a model exclude a fixed fraction of the documents
from training and flag them as ``held_out``, so that the output can also be used to evaluate the model.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_remove, col, crc32, lit, size

from quayside.llm.class_model import ClassModel
from quayside.llm.decontamination import find_contaminated_spans
from quayside.llm.language import fit_language_identifier
from quayside.llm.licenses import scan_licenses
from quayside.llm.near_duplicates import find_near_duplicate_groups
from quayside.llm.packing import pack_best_fit, build_near_duplicate_packing_items
from quayside.llm.quality import QualityFilter
from quayside.llm.token_files import read_token_files, tokenizer_path, write_token_files
from quayside.llm.toxicity import ToxicityClassifier
from quayside.scratch import new_scratch_path

TOKENIZER = "byte_bpe_50k.json"
END_ID = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Pack all documents into mixed-source training sequences, keeping exact and near duplicates in separate ones."""
    return pack_best_fit(
        build_near_duplicate_packing_items(read_table(spark, folder, "documents"))
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each document's lines as content or boilerplate, and decide whether to keep the document."""
    docs = read_table(spark, folder, "documents")
    verdict = QualityFilter.fit(docs, read_table(spark, folder, "labels")).judge("text")
    classified = docs.select("doc_id", verdict.alias("verdict")).select(
        "doc_id", "verdict.*"
    )
    line_counts = {
        "n_lines": size("is_content"),
        "n_content_lines": size(array_remove("is_content", False)),
    }
    return classified.withColumns(line_counts).drop("is_content")


def duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document to a group of exact and near duplicates, marking the first in each group as kept."""
    return find_near_duplicate_groups(read_table(spark, folder, "documents")).drop(
        "n_rows"
    )


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict the language of every document with a model trained on three quarters of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=4)
    prediction = fit_language_identifier(docs.filter(~held_out)).identify("text")
    return docs.select("doc_id", prediction.alias("guess")).select(
        "doc_id",
        held_out.alias("held_out"),
        col("guess.lang").alias("lang_pred"),
        "guess.score",
        "guess.rejected",
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document with a class-based bigram model trained on six sevenths of them."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(2, of=7)
    model = ClassModel.fit(docs.filter(~held_out))
    train_tokens = lit(model.n_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity with a classifier trained on four fifths of the labels."""
    docs = read_table(spark, folder, "documents")
    held_out = _is_in_fold(0, of=5)
    classifier = ToxicityClassifier.fit(
        docs, read_table(spark, folder, "labels").filter(~held_out)
    )
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), classifier.score("text").alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def benchmark_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """For each document, count the words that overlap benchmark passages and the benchmark items matched."""
    spans = find_contaminated_spans(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )
    return spans.select("doc_id", "passages.*").selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_file_index(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as token files to a new shared scratch path, then read back an index with checksums."""
    output_path = new_scratch_path(spark, "tokens")
    write_token_files(
        read_table(spark, folder, "documents"),
        output_path,
        tokenizer_path(TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_path).select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Detect the licences declared in each document and classify how restrictive they are."""
    return scan_licenses(read_table(spark, folder, "documents"))


def _is_in_fold(fold: int, of: int) -> Column:
    """Test fold membership using the CRC-32 of ``doc_id`` as a string. Rows with a null id belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)

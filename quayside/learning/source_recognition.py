"""Classify a file's source from its text, to detect files delivered under the wrong name.

Sources differ in layout rather than vocabulary. Each line is therefore normalised to a shape, with every
word replaced by ``a`` and every number by ``9``, and a file's features are the character trigrams of its shapes.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_max, col, expr

from quayside.functions import sql
from quayside.learning.training import fit_classifier
from quayside.operators.frames import aggregate
from quayside.sources.deliveries import DELIVERY_KEY, LINE_KEY

_N_FEATURES = 512
# Counts are scaled to this many lines so that files have equal weight, then rounded
# so that their sums do not depend on row order.
_LINES_PER_FILE = 10


def extract_file_features(lines: DataFrame) -> DataFrame:
    """Return one row per file, with its ``features`` vector and earliest ``received_at``."""
    shape_expr = (
        r"regexp_replace(regexp_replace(line_text, '\\p{L}++', 'a'), '[0-9]++', '9')"
    )
    distinct_lines = aggregate(
        lines, [*LINE_KEY, "line_text"], received_at="min(received_at)"
    )
    shape_counts = aggregate(
        distinct_lines.selectExpr("*", f"concat('^^', {shape_expr}, '$') AS shape"),
        [*DELIVERY_KEY, "shape"],
        n="count(*)",
        received_at="min(received_at)",
    )
    trigrams = shape_counts.selectExpr(
        "*", "posexplode(regexp_extract_all(shape, '(?s)(?=(...)).', 1)) AS (at, piece)"
    )
    bucket_counts = aggregate(
        trigrams.selectExpr("*", f"int(pmod(xxhash64(piece), {_N_FEATURES})) AS slot"),
        [*DELIVERY_KEY, "slot"],
        total="sum(n)",
        n_lines="sum(IF(at = 0, n, 0))",
        received_at="min(received_at)",
    )
    files = aggregate(
        bucket_counts,
        DELIVERY_KEY,
        totals="map_from_entries(collect_list(struct(slot, total)))",
        n_lines="sum(n_lines)",
        received_at="min(received_at)",
    )
    scale_expr = (
        f"slot -> round(coalesce(totals[slot], 0) * {_LINES_PER_FILE} / n_lines)"
    )
    features = array_to_vector(
        expr(f"transform(sequence(0, {_N_FEATURES - 1}), {scale_expr})")
    )
    return files.select(*DELIVERY_KEY, "received_at", features.alias("features"))


def train(files: DataFrame, path: str) -> PipelineModel | None:
    """Fit a naive Bayes classifier that predicts ``import_name`` and save it to ``path``."""
    return fit_classifier(files, "import_name", NaiveBayes(), path)


def predict(model: PipelineModel | None, files: DataFrame) -> DataFrame:
    """Return each file's ``predicted_source`` and ``confidence``. Both are null without a model."""
    if model is None:
        return files.selectExpr(
            "import_name",
            "task_id",
            f"{sql.NULL_TEXT} AS predicted_source",
            "double(NULL) AS confidence",
        )
    return model.transform(files).select(
        "import_name",
        "task_id",
        col("predicted").alias("predicted_source"),
        array_max(vector_to_array(col("probability"))).alias("confidence"),
    )

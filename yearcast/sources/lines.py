"""Exported text lines to labelled vectors.

An export delivers text files of `label,f1,...,fn` lines; a file may be delivered again
later under the same name. The functions here pick the current delivery of every line,
classify each line (valid, blank, not numeric, wrong width) and turn valid lines into
`(label double, features array<double>)` rows. Parsing is pure column expressions.

Scale notes: picking the current line is one hash-partitioned aggregate keyed on
(split, file_name, line_no), a near-unique key, so no task receives a hot group; map-side
partial aggregation collapses copies before the shuffle. Classification and parsing run
after that shuffle, inside whole-stage code generation.
"""

from __future__ import annotations

import logging
import threading
import time

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from yearcast.functions.lines import (
    clean_line,
    field_count,
    is_blank,
    is_numeric_line,
    label_field,
    parse_doubles,
)
from yearcast.sources.tables import SPLIT_TABLES, read_table

LOG = logging.getLogger(__name__)

DEFAULT_WIDTH = 90
LINE_KEYS = ("file_name", "line_no")

# Rejection reasons, in the order they are tested.
BLANK, NOT_NUMERIC, WIDTH = "blank", "not_numeric", "width"


def read_both_splits(spark: SparkSession, root: str) -> DataFrame:
    """Train and test lines in one frame, tagged with their `split`."""
    parts = [read_table(spark, root, table).withColumn("split", F.lit(split)) for split, table in SPLIT_TABLES.items()]
    return parts[0].unionByName(parts[1])


def current_lines(lines: DataFrame, keys: tuple[str, ...] = LINE_KEYS, payload: tuple[str, ...] = ("line",)) -> DataFrame:
    """Latest delivery of every line: the row with the greatest `landed_at` per key.

    Rows equal in key and `landed_at` are copies, so identical rows collapse to one.
    Repeated line texts at different positions stay separate rows. `payload` names the
    columns carried along (the raw `line` by default, or values already derived from it,
    which then cross the network instead of the text).

    Plan: the latest `landed_at` per key is a hash aggregate over the key columns only; the
    lines meet it in a join that can spill, and the final distinct reuses the join's
    partitioning, so the payload crosses the network once.
    """
    latest = lines.groupBy(*keys).agg(F.max("landed_at").alias("_latest"))
    matched = lines.join(
        latest,
        # `>=` against the maximum is equality, but keeps the join keyed on the line key alone,
        # so the aggregate's partitioning is reused.
        [lines[k] == latest[k] for k in keys] + [lines["landed_at"] >= latest["_latest"]],
        "left_semi",
    )
    return matched.select(*keys, *payload, "landed_at").dropDuplicates()


def _reason(cleaned: Column, n_fields: Column, width: int | None) -> Column:
    reason = F.when(is_blank(cleaned), F.lit(BLANK)).when(~is_numeric_line(cleaned), F.lit(NOT_NUMERIC))
    if width is not None:
        reason = reason.when(n_fields != width + 1, F.lit(WIDTH))
    return reason


def classify_lines(lines: DataFrame, width: int | None = DEFAULT_WIDTH) -> DataFrame:
    """Add `reason` (null for a valid line), `n_fields`, `label` and `features`.

    `label` and `features` are meaningful only where `reason` is null.

    With `width=None` any width of two or more fields is accepted, as the ragged
    scan does; a single numeric field is then rejected as `width`.
    """
    staged = lines.withColumn("_cleaned", clean_line(F.col("line")))
    staged = staged.withColumn("n_fields", field_count(F.col("_cleaned")).cast("int"))
    reason = _reason(F.col("_cleaned"), F.col("n_fields"), width)
    if width is None:
        reason = reason.when(F.col("n_fields") < 2, F.lit(WIDTH))
    staged = staged.withColumn("reason", reason)
    # Parsing does not wait on the validity test, so a later filter on `reason` does not
    # evaluate the validity regex a second time; rejected rows are never read as records.
    staged = staged.withColumn("_values", parse_doubles(F.col("_cleaned")))
    return staged.withColumn("label", F.col("_values")[0]).withColumn(
        "features", F.slice(F.col("_values"), 2, F.size(F.col("_values")) - 1)
    ).drop("_cleaned", "_values")


def labelled_rows(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Valid classified lines as `(..., file_name, line_no, label, features)`."""
    return classified.where(F.col("reason").isNull()).select(*extra, *LINE_KEYS, "label", "features")


def rejected_rows(classified: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rejected classified lines with their reason, field count and raw text."""
    return classified.where(F.col("reason").isNotNull()).select(
        *extra, *LINE_KEYS, "reason", "n_fields", F.col("line").alias("raw")
    )


def valid_current_lines(spark: SparkSession, root: str, split: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Valid current lines of one split as `(file_name, line_no, label, features)`."""
    lines = read_table(spark, root, SPLIT_TABLES[split])
    return labelled_rows(classify_lines(current_lines(lines), width))


def valid_current_splits(spark: SparkSession, root: str, width: int = DEFAULT_WIDTH) -> DataFrame:
    """Valid current lines of both splits as `(split, file_name, line_no, label, features)`."""
    both = read_both_splits(spark, root)
    current = current_lines(both, ("split", *LINE_KEYS))
    return labelled_rows(classify_lines(current, width), ("split",))


def scan_labelled(lines: DataFrame) -> tuple[DataFrame, Observation]:
    """Every raw line the ragged loader accepts, as labelled vectors of any width.

    No de-duplication and no width check: lines with 88, 92 or 180 features pass. The
    returned observation reports `accepted` and `rejected` counts once an action has run
    on the frame, without a second pass over the data.
    """
    classified = classify_lines(lines, width=None)
    observation = Observation("labelled_scan")
    observed = classified.observe(
        observation,
        F.count_if(F.col("reason").isNull()).alias("accepted"),
        F.count_if(F.col("reason").isNotNull()).alias("rejected"),
    )
    return labelled_rows(observed), observation


def load_text_export(spark: SparkSession, folder: str) -> DataFrame:
    """Labelled vectors from a folder of plain text exports, one `label,f1,...,fn` per line.

    Lines end at a line feed, a carriage return or both. Accepted lines are those of
    `scan_labelled`: any width of at least one feature; all others give nothing.
    """
    classified = classify_lines(spark.read.text(folder).withColumnRenamed("value", "line"), width=None)
    return classified.where(F.col("reason").isNull()).select("label", "features")


def report_when_observed(observation: Observation, what: str, wait_seconds: float = 3600.0) -> None:
    """Log the accepted and rejected counts of an observed scan once its first action has run.

    Rejected lines make it a warning, which is shown unless logging is set up otherwise. The
    counts ride along with the caller's own action, so reporting them costs no pass. A scan
    that isn't run within `wait_seconds` isn't reported.
    """

    def wait_and_log() -> None:
        until = time.monotonic() + wait_seconds
        while not observation._jo.future().isCompleted():
            if time.monotonic() > until:
                return
            time.sleep(0.2)
        counts = observation.get
        level = logging.WARNING if counts["rejected"] else logging.INFO
        LOG.log(level, "%s: %d lines accepted, %d rejected", what, counts["accepted"], counts["rejected"])

    threading.Thread(target=wait_and_log, name=f"observe-{what}", daemon=True).start()


def scan_labels(lines: DataFrame) -> DataFrame:
    """Only the label of every raw line, read from the text before the first comma."""
    return lines.select(*LINE_KEYS, label_field(F.col("line")).alias("label")).where(F.col("label").isNotNull())


def spread_partitions(df: DataFrame, min_partitions: int) -> DataFrame:
    """Spread rows over at least `min_partitions` partitions for parallel training.

    Rows that already lie in as many partitions stay where they are. Otherwise round-robin
    repartitioning balances them; an explicit count is never coalesced by adaptive execution.
    """
    return df if df.rdd.getNumPartitions() >= min_partitions else df.repartition(min_partitions)


def above(df: DataFrame, threshold: float | None, column: str = "label") -> DataFrame:
    """Keep rows whose label is strictly above `threshold`; `None` keeps every row."""
    if threshold is None:
        return df
    return df.where(F.col(column) > F.lit(float(threshold)))


def from_year(df: DataFrame, lowest: int, column: str = "label") -> DataFrame:
    """Keep rows whose label is at least `lowest` (inclusive)."""
    return df.where(F.col(column) >= F.lit(float(lowest)))

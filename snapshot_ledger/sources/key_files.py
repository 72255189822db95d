"""Key files: the list of company numbers a loader run was asked to fetch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapshot_ledger.functions.columns import strip_unicode
from snapshot_ledger.operators.ordered import running_count


def key_list_scan(key_lines: DataFrame) -> DataFrame:
    """Strip each key line, drop blank ones, keep order, case and repeats.

    A header or comment line is kept as a key: the loader requested it as written.
    Output: ``batch_id, source_file, line_no, company_number``.
    """
    stripped = key_lines.select(
        "batch_id", "source_file", "line_no", strip_unicode(F.col("line")).alias("company_number")
    )
    return stripped.filter(F.length("company_number") > 0)


def read_key_files(spark: SparkSession, path: str, batch_id: str) -> DataFrame:
    """Key lines from raw text files (one key per line) for a run named ``batch_id``.

    Lines split on LF, CR and CRLF; ``line_no`` is 1-based within each file. Files are
    read as ordinary splittable text: a line's position is (start of its split, position
    within the split), and the line number is a running count per file over that order,
    computed per split with the offsets of earlier splits carried in, so a very large key
    file is numbered by many tasks.
    """
    lines = spark.read.text(path).select(
        F.col("_metadata.file_path").alias("source_file"),
        F.col("_metadata.file_block_start").alias("_split"),
        F.monotonically_increasing_id().alias("_pos"),
        F.col("value").alias("line"),
    )
    numbered = running_count(lines, ["source_file"], [F.col("_split"), F.col("_pos")], F.col("_split"), "line_no")
    return numbered.select(F.lit(batch_id).alias("batch_id"), "source_file", F.col("line_no").cast("int"), "line")

"""Orders straight from a folder of exports, with nothing else known about the files.

All files are scanned as text lines. One pass notes for each file split how many lines it has and
which comes first; a file's header is the first line of its first split. The second pass gives each
line its number and its file's header, and reads it by the layout that the header names. Files are
found, told apart and read by Spark's scan alone: no list of paths passes the driver, only the
distinct headers do.

What concerns a file, such as whether its name is an order file's, is settled on the splits. They are
written out between the passes: Spark then knows how small they are, and needn't shuffle the lines
to join them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stockflow.functions.text import file_name_of
from stockflow.operators.mapping import detect_platform
from stockflow.sources import store
from stockflow.sources.csv import is_order_csv, lines_under_headers, normalized_path, scanned_lines


def _scanned(spark: SparkSession, folder: str) -> DataFrame:
    """Text lines of all .csv files under the folder, with what Spark knows of their place."""
    return scanned_lines(spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.csv").text(folder))


def _splits(lines: DataFrame, folder: str) -> DataFrame:
    """One row for each file split: the lines before it in its file, the file's header and id, its path
    below the folder, and whether it is an order file."""
    splits = lines.groupBy("path", "block").agg(
        F.min("place").alias("first"), F.count(F.lit(1)).alias("lines"), F.min_by("value", "place").alias("line"),
        F.max("size_bytes").alias("size_bytes"), F.max("uploaded_at").alias("uploaded_at"))
    in_file = Window.partitionBy("path").orderBy("block")
    root = normalized_path(F.lit(folder.rstrip("/") + "/"))
    path = normalized_path(F.col("path"))
    below = F.when(F.startswith(path, root), F.substring(path, F.length(root) + 1, F.length(path))).otherwise(path)
    return splits.select(
        "path", "block", "first", "size_bytes", "uploaded_at", below.alias("file_path"), F.xxhash64(below).alias("file_id"),
        is_order_csv(file_name_of(path)).alias("is_order_file"),
        F.coalesce(F.sum("lines").over(in_file.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"),
        F.regexp_replace(F.first("line").over(in_file), "^\ufeff", "").alias("header"))


def read_order_folder(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The catalogue of the order files under a folder, and their lines.

    The catalogue has the columns of export_files but the shop. A file's id follows from its path
    below the folder, so it stays the same when other files come or go. Lines have file_id, row_no
    (the header is line 1) and all text columns, null tokens as nulls. Files without a listing-code
    column are in the catalogue only, and empty files are nowhere."""
    scanned = _scanned(spark, folder)
    splits = store.write_version(_splits(scanned, folder), store.new_run_dir(spark, "order_folder"), "splits", store.new_version())
    splits = splits.where("is_order_file")
    files = splits.where("before = 0").select("file_id", "file_path", "header", "uploaded_at", "size_bytes")
    # Files of one header are read alike, so each distinct header is judged once.
    layouts = detect_platform(files.select(F.col("header").alias("file_id"), "header").distinct())
    headers = [row.file_id for row in layouts.where("sku_column IS NOT NULL").collect()]
    return files, lines_under_headers(scanned, splits.where(F.col("header").isin(headers)), headers)

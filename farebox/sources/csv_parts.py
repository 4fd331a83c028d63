"""Split CSV text into parts so that one large file cannot cause a straggler task or exhaust its memory.

The task that scans a large file only finds record boundaries. The parts, each including the file's
header, are then parsed across the cluster. A small file is a single part, so one plan handles all sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    size,
    when,
)

from farebox.operators.columns import evaluate_once
from farebox.operators.partitioning import full_parallelism
from farebox.sources.csv_text import RECORD, parse_csv, strip_byte_order_mark

LARGE_FILE_BYTES = 4 << 20
RECORDS_PER_PART = 2000


def parse_in_parts(files_df: DataFrame) -> DataFrame:
    """Parse files like ``parse_csv``, but return one row per file part, numbered from 0 by ``cut_no``."""
    newlines = r"(?:\r?\n)*+"
    header_regex = rf"\A{newlines}{RECORD}"
    records_regex = rf"(?:{RECORD}{newlines}){{1,{RECORDS_PER_PART}}}+"
    chunks = regexp_extract_all(
        strip_byte_order_mark(col("csv_text")),
        lit(f"{header_regex}|{records_regex}"),
        0,
    )
    is_large = octet_length("csv_text") > LARGE_FILE_BYTES
    chunked_df = evaluate_once(
        files_df, _chunks=when(is_large, chunks).otherwise(array("csv_text"))
    )
    body_chunks = posexplode_outer(F.slice("_chunks", 2, size("_chunks")))
    passthrough_cols = [name for name in files_df.columns if name != "csv_text"]
    parts_df = (
        chunked_df.withColumn("_start", get("_chunks", 0))
        .select(*passthrough_cols, "_start", body_chunks.alias("cut_no", "_body"))
        .fillna(0, "cut_no")
        .repartition(
            full_parallelism(files_df.sparkSession), *passthrough_cols, "cut_no"
        )
    )
    return parse_csv(
        parts_df.select(
            *passthrough_cols,
            "cut_no",
            concat_ws("\n", "_start", "_body").alias("csv_text"),
        )
    )

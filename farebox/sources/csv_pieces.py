"""Read a CSV file of any size from text chunks split at arbitrary character offsets.

Whether a line break ends a record depends on all preceding text. However, the parser can enter a chunk in only
three states, so each chunk's exit state is computed for every entry state, and these transitions are composed
in file order. No task processes more than a few chunks.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    element_at,
    expr,
    floor,
    length,
    lit,
    posexplode,
    regexp_extract,
    size,
    sort_array,
    struct,
    when,
)

from farebox.functions.arrays import constant_at
from farebox.operators.columns import evaluate_once
from farebox.operators.ordering import with_row_numbers, with_running_totals
from farebox.operators.partitioning import full_parallelism
from farebox.sinks.scratch import materialize
from farebox.sources.csv_text import RECORD, ends_inside_quotes, strip_byte_order_mark

CHUNKS_PER_GROUP = 1000

# Parser states, and the text prefix that puts the parser in each one.
_QUOTE_OPENS, _IN_PLAIN_CELL, _IN_QUOTES = range(3)
_STATE_PREFIXES = ("", "x", '"')


def align_chunks_to_records(chunks_df: DataFrame) -> DataFrame:
    """Realign ``piece_text`` chunks, ordered by ``piece_id``, into ``csv_text`` parts with a header and whole records."""
    numbered_df = with_row_numbers(
        chunks_df.filter("piece_text != ''"), ["piece_id"], "n"
    )
    text = when(col("n") == 1, strip_byte_order_mark(col("piece_text"))).otherwise(
        col("piece_text")
    )
    text_df = numbered_df.select((col("n") - 1).alias("n"), text.alias("text"))
    transitions_df = materialize(
        text_df.select(
            "n", array(*map(_state_after, _STATE_PREFIXES)).alias("leads_to")
        )
    )
    states_df = text_df.join(
        _compute_entry_states(transitions_df, transitions_df.count()), "n"
    )

    # A chunk's head, through its first record terminator, completes the previous part. The remainder starts a new part.
    state_prefix = constant_at(_STATE_PREFIXES, "state")
    first_line = regexp_extract(
        concat(state_prefix, "text"), rf"\A(?:{RECORD})?+\r?\n", 0
    )
    heads_df = materialize(
        states_df.select(
            "n", "text", (length(first_line) - length(state_prefix)).alias("head")
        )
    )
    ends_record = col("head") > 0
    indexed_df = with_running_totals(
        heads_df,
        [],
        ["n"],
        floor(col("n") / CHUNKS_PER_GROUP),
        cut_no=ends_record.cast("int"),
    )
    fragments_df = indexed_df.selectExpr(
        "n",
        "stack(2, cut_no - 1, left(text, head), cut_no, substr(text, greatest(head, 0) + 1)) AS (cut_no, text)",
    )
    parts_df = materialize(
        fragments_df.filter("text != ''")
        .repartition(full_parallelism(chunks_df.sparkSession), "cut_no")
        .groupBy("cut_no")
        .agg(
            array_join(sort_array(collect_list(struct("n", "text")))["text"], "").alias(
                "csv_text"
            )
        )
    )
    return _prepend_header(parts_df)


def _state_after(lead_in: str) -> Column:
    text = concat(lit(lead_in), "text")
    return (
        when(ends_inside_quotes(text), _IN_QUOTES)
        .when(ends_inside_quotes(concat(text, lit('"'))), _QUOTE_OPENS)
        .otherwise(_IN_PLAIN_CELL)
    )


def _compute_entry_states(transitions_df: DataFrame, num_steps: int) -> DataFrame:
    """Compute the entry ``state`` of each zero-based step ``n`` by recursively composing groups of transitions."""
    ordered_steps = sort_array(collect_list(struct("n", "leads_to")))["leads_to"]
    groups_df = transitions_df.groupBy(expr(f"n DIV {CHUNKS_PER_GROUP} AS n")).agg(
        ordered_steps.alias("steps")
    )
    if num_steps <= CHUNKS_PER_GROUP:
        states_df = groups_df.withColumn("state", lit(_QUOTE_OPENS))
    else:
        exit_states = [
            aggregate("steps", lit(start), lambda state, step: step[state])
            for start in range(len(_STATE_PREFIXES))
        ]
        parent_df = groups_df.select("n", array(*exit_states).alias("leads_to"))
        states_df = groups_df.join(
            _compute_entry_states(parent_df, math.ceil(num_steps / CHUNKS_PER_GROUP)),
            "n",
        )
    state_path = aggregate("steps", array("state"), _append_next_state)
    exploded_df = states_df.select(
        "n", posexplode(F.slice(state_path, 1, size("steps"))).alias("place", "state")
    )
    return exploded_df.selectExpr(f"n * {CHUNKS_PER_GROUP} + place AS n", "state")


def _append_next_state(path: Column, step: Column) -> Column:
    return array_append(path, step[element_at(path, -1)])


def _prepend_header(parts_df: DataFrame) -> DataFrame:
    """Prepend the file's header record to every later part, and drop the blank lines before the header."""
    non_empty_df = evaluate_once(
        parts_df, first=regexp_extract("csv_text", RECORD, 0)
    ).filter("first != ''")
    header = non_empty_df.agg(F.min(struct("cut_no", "first"))).first()[0]
    if header is None:
        return parts_df.limit(0)
    prefix = when(col("cut_no") > header.cut_no, header.first)
    return parts_df.filter(col("cut_no") >= header.cut_no).withColumn(
        "csv_text", concat_ws("\n", prefix, "csv_text")
    )

"""Parse responses from a paginated JSON feed.

A response is *valid* if its HTTP status is 200 and its body is a JSON array of objects, possibly empty.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    array_size,
    col,
    concat,
    flatten,
    forall,
    from_json,
    get,
    lit,
    map_contains_key,
    map_entries,
    map_from_entries,
    map_keys,
    octet_length,
    regexp_replace,
    reverse,
    size,
    sort_array,
    substr,
    transform,
    transform_values,
    when,
    zip_with,
)

from farebox.operators.columns import evaluate_once

_RECORDS = "array<map<string,string>>"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Matches a numeric literal that the JSON parser would reformat, such as 1.50, 1e3 or -0.
_REFORMATTED_NUMBER = r"[:,\[]\s*+(?:-0|-?[0-9]++[.eE])"
# Captures everything up to the next number outside a string, then the number itself.
_NEXT_NUMBER = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-]++)*+)([0-9-][0-9.eE+-]*+)'
# A Unicode noncharacter used as a sentinel to distinguish temporarily quoted numbers from ordinary strings.
_NUMBER_MARKER = "\ufdd0"


def _deduplicate_keys(record: Column) -> Column:
    """Keep only the last value of each duplicate key in an object; Spark's parser retains all of them."""
    keys = map_keys(record)
    last_entries = F.filter(
        map_entries(record),
        lambda entry, position: array_position(reverse(keys), entry.key)
        == size(keys) - position,
    )
    has_duplicates = size(array_distinct(keys)) < size(keys)
    return when(has_duplicates, map_from_entries(last_entries)).otherwise(record)


def _restore_number_literals(records: Column, text: Column) -> Column:
    """Restore original numeric literals by reparsing the few affected pages with their numbers quoted."""

    def restore_value(value: Column, marked_value: Column) -> Column:
        nested_json = regexp_replace(
            marked_value, f'"{_NUMBER_MARKER}([0-9.eE+-]++)"', "$1"
        )
        number_literal = substr(marked_value, lit(2))
        return (
            when(value == marked_value, value)
            .when(value.rlike(r"\A[\[{]"), nested_json)
            .otherwise(number_literal)
        )

    def restore_record(record: Column, marked_record: Column) -> Column:
        return transform_values(
            record, lambda key, value: restore_value(value, marked_record[key])
        )

    marked_text = regexp_replace(text, _NEXT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')
    marked_records = transform(from_json(marked_text, _RECORDS), _deduplicate_keys)
    needs_reparse = records.isNotNull() & text.rlike(_REFORMATTED_NUMBER)
    return when(
        needs_reparse, zip_with(records, marked_records, restore_record)
    ).otherwise(records)


def parse_responses(responses_df: DataFrame, exact_numbers: bool = True) -> DataFrame:
    """Add ``records``, an array of string-to-string maps, or null if the response is invalid.

    Nested values become compact JSON. Callers that only need the keys can disable ``exact_numbers``.
    """
    parsed_wrapper, records, exact_records = _parsing_expressions()
    pages_df = evaluate_once(
        evaluate_once(responses_df, _framed=parsed_wrapper), records=records
    ).drop("_framed")
    return evaluate_once(pages_df, records=exact_records) if exact_numbers else pages_df


@cache
def _parsing_expressions() -> tuple[Column, Column, Column]:
    """Build the response parsing expressions. Cached because building them takes a thousand JVM calls."""
    text = col("response_text")
    # The parser stops after the first JSON value. Wrapping the body in an outer array with a sentinel turns
    # any trailing content into a syntax error.
    wrapped_text = concat(lit("["), text, lit(',[{"end of response":null}]]'))
    parsed_wrapper = when(
        col("http_status") == 200,
        from_json(wrapped_text, f"array<{_RECORDS}>", _STRICT_JSON),
    )
    body = get("_framed", 0)
    is_valid = (
        (size("_framed") == 2)
        & map_contains_key(get(get("_framed", 1), 0), "end of response")
        & forall(body, lambda record: record.isNotNull())
    )
    return (
        parsed_wrapper,
        when(is_valid, transform(body, _deduplicate_keys)),
        _restore_number_literals(col("records"), text),
    )


def parse_pages(responses_df: DataFrame) -> DataFrame:
    """Replace each response body with its parsed ``records`` and the lightweight columns used for pagination."""
    return parse_responses(responses_df).select(
        "feed_id",
        "download_id",
        "page_no",
        "page_id",
        "page_limit",
        "fetched_at",
        array_size("records").alias("record_count"),
        octet_length("response_text").alias("byte_count"),
        sort_array(array_distinct(flatten(transform("records", map_keys)))).alias(
            "keys"
        ),
        "records",
    )

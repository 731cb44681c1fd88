"""Column expressions over whole texts, designed to scale roughly linearly with text length."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    call_function,
    concat,
    explode,
    get,
    greatest,
    length,
    lit,
    log2,
    octet_length,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    split,
    struct,
    substr,
    substring,
    transform,
    when,
    zeroifnull,
    zip_with,
)


def bind_once(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` references it repeatedly or in a loop."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def with_column_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections reuse it instead of recomputing it."""
    return df.withColumn(name, explode(F.array(value)))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of an array with `combine`, in a logarithmic number of passes."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = call_function("shiftleft", lit(1), exponent)
        return transform(
            acc,
            lambda x, i: when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        )

    return bind_once(values, scan)


def find_regex_matches(text: Column, pattern: str) -> Column:
    """Return the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has code point offsets (`start`, `end`), byte offsets (`first_byte`, `end_byte`) and its `value`.
    """

    def pack_lengths(string: Column) -> Column:
        # Pack the code point and byte lengths into one long, so that a single prefix sum gives both offsets.
        return shiftleft(length(string).cast("long"), 32) + octet_length(string)

    def build_match(value: Column, packed_end: Column) -> Column:
        end = shiftright(packed_end, 32).cast("int")
        end_byte = packed_end.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(
            (end - length(value)).alias("start"),
            end.alias("end"),
            (end_byte - octet_length(value)).alias("first_byte"),
            end_byte.alias("end_byte"),
            value.alias("value"),
        )

    def add_offsets(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        increments = zip_with(
            gaps, values, lambda gap, value: pack_lengths(gap) + pack_lengths(value)
        )
        return zip_with(
            values, prefix_scan(increments, lambda acc, x: acc + x), build_match
        )

    return bind_once(regexp_extract_all(text, lit(pattern), 0), add_offsets)


def replace_spans(
    text: Column, spans: Column, replacement_fn: Callable[[Column, Column], Column]
) -> Column:
    """Replace each of the `spans` in `text`. The spans must be `find_regex_matches` results sorted by start.

    `replacement_fn` receives a span and the number of its bytes that no earlier span covers. A span that is already
    fully covered is skipped.
    """

    def rebuild_text(
        text_bytes: Column, sorted_spans: Column, max_ends: Column
    ) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = zeroifnull(get(max_ends, index - 1))
            uncovered_bytes = span["end_byte"] - greatest(span["first_byte"], prev_end)
            gap = substring(
                text_bytes, prev_end + 1, span["first_byte"] - prev_end
            ).cast("string")
            return when(
                uncovered_bytes > 0, concat(gap, replacement_fn(span, uncovered_bytes))
            )

        suffix = substr(text_bytes, zeroifnull(array_max(max_ends)) + 1).cast("string")
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def apply_replacements(sorted_spans: Column) -> Column:
        max_ends = prefix_scan(sorted_spans["end_byte"], greatest)
        return bind_once(
            text.cast("binary"),
            lambda text_bytes: bind_once(
                max_ends, lambda bound: rebuild_text(text_bytes, sorted_spans, bound)
            ),
        )

    return bind_once(spans, apply_replacements)

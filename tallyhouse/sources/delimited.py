"""CSV readers that map columns by position and read every field as a string.

:func:`csv_load` is a plain bulk load. The other readers also track each record's source file and
position, which loads need to keep the first of two duplicates or to report rejected records.
"""

import re
import urllib.parse
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    char_length,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    instr,
    lag,
    last,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_count,
    regexp_extract_all,
    replace,
    sort_array,
    struct,
    substr,
    transform,
    when,
    zeroifnull,
)
from pyspark.sql.types import StringType, StructField, StructType

from tallyhouse.functions.columns import to_column, columns, quote_identifier
from tallyhouse.sources.folders import read_files
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier

# Field values treated as null, whether or not they are quoted.
NULL_MARKERS = ("\\N", "NULL")

WHOLE_FILE_BYTES = 256 * 2**20
CHUNK_LINES = 10_000

# Quotes escape commas and line breaks only when the field starts with a quote.
_FIELD = r'(?:"[^"]*+")*+(?:[^,\r\n]++|\r(?!\n))*+'
_ALL_QUOTES_CLOSED = r'\A(?:(?:"[^"]*+")*+(?!")[^,\n]*+[,\n])*+\z'
_WILDCARD = re.compile(r"[\\*?\[\]{}]")


def csv_load(
    spark: SparkSession, path: str, schema: StructType, **options: object
) -> DataFrame:
    """Bulk-load CSV files whose first non-empty line is a header. Empty fields become null.

    ``options`` are passed to Spark's CSV reader, e.g. ``sep``, ``quote``, ``escape`` and
    ``header``. Pass ``multiLine=False`` if no field contains a line break, so that Spark can split
    large files across tasks. Like Spark's reader, this skips names starting with ``_`` or ``.``;
    :func:`read_csv_records` does not.
    """
    options = {"header": True, "escape": '"', "multiLine": True, **options}
    raw_df = (
        spark.read.schema(_string_schema(schema.names)).options(**options).csv(path)
    )
    return raw_df.withColumns(
        {name: _nullify_markers(quote_identifier(name)) for name in schema.names}
    )


def csv_records(files_df: DataFrame, text_col: str, names: Sequence[str]) -> DataFrame:
    """Parse CSV files stored one per row, skipping each file's first line and all empty lines.

    The result has the other columns of ``files_df``, a 1-based ``record_no`` and one string column
    per name. Empty fields stay empty, missing fields are null and extra fields are ignored. Fields
    with malformed quoting are kept verbatim. Parsing does not require a shuffle.
    """
    metadata_cols = columns(name for name in files_df.columns if name != text_col)
    # Treat EOF as a line ending so that a trailing carriage return is not read as field content.
    text = concat(to_column(text_col).cast("string"), lit("\n"))
    matches = regexp_extract_all(text, _record_pattern(len(names)))
    records_df = files_df.select(
        *metadata_cols, posexplode(matches).alias("_index", "_record")
    )
    raw_fields = regexp_extract_all(concat(lit(","), "_record"), lit(f",({_FIELD})"))
    record_no = (col("_index") + 1).alias("record_no")
    split_df = add_optimization_barrier(
        records_df.select(*metadata_cols, record_no, raw_fields.alias("_fields"))
    )
    unquoted = transform("_fields", _unquote).alias("_fields")
    fields = [
        _nullify_markers(f"get(_fields, {i})").alias(name)
        for i, name in enumerate(names)
    ]
    values_df = add_optimization_barrier(
        split_df.select(*metadata_cols, "record_no", unquoted)
    )
    return add_optimization_barrier(
        values_df.select(*metadata_cols, "record_no", *fields)
    )


def read_csv_records(
    spark: SparkSession,
    directory: str,
    names: Sequence[str],
    whole_file_bytes: int = WHOLE_FILE_BYTES,
    chunk_lines: int = CHUNK_LINES,
) -> DataFrame:
    """Apply :func:`csv_records` to every CSV under ``directory``, adding file_id and file_name.

    Files larger than ``whole_file_bytes`` are split across tasks. This produces the same records,
    even when quoted fields contain line breaks.
    """
    metadata_cols = ["file_id", "file_name"]
    files_df = read_files(spark, directory, "csv")
    is_large = (col("length") > whole_file_bytes) & col("uri").isNotNull()
    records_df = csv_records(
        files_df.filter(~is_large).select(*metadata_cols, "content"), "content", names
    )

    large_files_df = files_df.filter(is_large).select(
        *metadata_cols, col("uri").alias("file_path")
    )
    uris = [row.file_path for row in large_files_df.select("file_path").collect()]
    paths = [_WILDCARD.sub(r"\\\g<0>", urllib.parse.unquote(uri)) for uri in uris]
    if not paths:
        return records_df
    chunks_df = _group_lines_into_chunks(
        spark.read.text(paths, lineSep="\n"), chunk_lines
    )
    sections_df = _align_to_record_boundaries(chunks_df, large_files_df)
    parsed_df = csv_records(
        sections_df.select(*metadata_cols, "earlier", "text"), "text", names
    )
    record_no = col("earlier") + col("record_no")
    return records_df.unionByName(
        parsed_df.withColumn("record_no", record_no).drop("earlier")
    )


def _group_lines_into_chunks(lines_df: DataFrame, chunk_lines: int) -> DataFrame:
    """Group the lines of each file split into chunks with columns file_path, place and text."""
    indexed_df = lines_df.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        monotonically_increasing_id().alias("line"),
        concat("value", lit("\n")).alias("text"),
    )
    chunk_key = struct("split", expr(f"line DIV {chunk_lines}").alias("piece")).alias(
        "place"
    )
    return materialize(
        indexed_df.groupBy("file_path", chunk_key).agg(_concat_text_in_order("line")),
        "pieces",
    )


def _align_to_record_boundaries(chunks_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Merge each chunk that starts inside a quoted field into the previous chunk.

    Each chunk is parsed twice, assuming it starts outside quotes and then inside. A window over
    just these parse states determines the actual state from the preceding chunks. The ``earlier``
    output column is the number of preceding records in the file.
    """
    window = Window.partitionBy("file_path").orderBy("place")
    first_chunks_df = chunks_df.groupBy("file_path").agg(
        F.min("place").alias("place"), lit(True).alias("top")
    )
    without_header = substr(
        "text", when(col("top"), instr("text", "\n") + 1).otherwise(1)
    )
    chunks_df = chunks_df.join(
        first_chunks_df, ["file_path", "place"], "left"
    ).withColumn("text", without_header)

    has_quote = col("text").contains('"').alias("has_quote")
    states_df = chunks_df.select(
        "file_path",
        "place",
        has_quote,
        _chunk_parse_state("", "outside"),
        _chunk_parse_state('"', "inside"),
    )
    from_outside = col("outside.ends_open")
    from_inside = col("inside.ends_open")
    # A chunk resets the quote state (both parses end the same way), preserves it, or flips it.
    flips_df = states_df.withColumn(
        "flips", count_if(from_outside & ~from_inside).over(window)
    )
    reset_state = when(
        from_outside == from_inside, from_outside.cast("int") + col("flips")
    )
    last_reset = zeroifnull(last(reset_state, ignorenulls=True).over(window))
    # An opening quote with no later quote to close it is treated as a literal character.
    file_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    has_later_quote = count_if("has_quote").over(file_window) > count_if(
        "has_quote"
    ).over(window)
    end_states_df = flips_df.withColumn(
        "ends_open", ((last_reset + col("flips")) % 2 == 1) & has_later_quote
    )
    resolved_df = end_states_df.withColumn(
        "continues", lag("ends_open", default=False).over(window)
    )

    state = when(col("continues"), col("inside")).otherwise(col("outside"))
    record_count = when(col("ends_open"), state.once_closed).otherwise(state.records)
    new_record_count = record_count - col("continues").cast("int")
    offsets_df = resolved_df.select(
        "file_path",
        "place",
        count_if(~col("continues")).over(window).alias("section"),
        (F.sum(new_record_count).over(window) - new_record_count).alias("earlier"),
    ).join(files_df, "file_path")
    by_section = chunks_df.join(offsets_df, ["file_path", "place"]).groupBy(
        *files_df.columns, "section"
    )
    sections_df = by_section.agg(
        F.min("earlier").alias("earlier"), _concat_text_in_order("place")
    )
    return sections_df.withColumn("text", concat(lit("\n"), "text"))


def _chunk_parse_state(prefix: str, name: str) -> Column:
    text = concat(lit("\n" + prefix), "text")
    ends_open = ~text.rlike(_ALL_QUOTES_CLOSED)
    record_count, count_if_closed = (
        regexp_count(concat(text, lit(suffix)), _record_pattern(1))
        for suffix in ("", '"')
    )
    return struct(
        ends_open.alias("ends_open"),
        record_count.alias("records"),
        count_if_closed.alias("once_closed"),
    ).alias(name)


def _concat_text_in_order(order_col: str) -> Column:
    parts = sort_array(collect_list(struct(order_col, "text")))
    return array_join(parts["text"], "").alias("text")


def _record_pattern(num_fields: int) -> Column:
    """Build a regex for a newline and a non-empty record, capturing the first ``num_fields``."""
    return lit(
        rf"\n(?!\r?\n|\z)({_FIELD}(?:,{_FIELD}){{0,{num_fields - 1}}}+)(?:,{_FIELD})*+"
    )


def _string_schema(names: Sequence[str]) -> StructType:
    return StructType([StructField(name, StringType()) for name in names])


def _unquote(field: Column) -> Column:
    is_quoted = field.startswith('"') & field.endswith('"') & (field != '"')
    inner = field.substr(lit(2), char_length(field) - 2)
    return when(is_quoted, replace(inner, lit('""'), lit('"'))).otherwise(field)


def _nullify_markers(field: str) -> Column:
    """Evaluate the SQL expression ``field``, replacing null markers with null."""
    markers = ", ".join(f"r'{marker}'" for marker in NULL_MARKERS)
    return expr(f"if({field} IN ({markers}), NULL, {field})")

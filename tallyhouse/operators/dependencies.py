"""Profile functional dependencies between columns, which can be used to impute missing values.

Values are first encoded as integers. Each row is then shuffled once per column, to the shard for
its value in that column, where it is counted against all other columns in one pass. Hot values are
not sharded: their rows are counted in the shards of the co-occurring values, or aggregated
map-side if those values are also hot.
"""

import itertools
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import (
    BinaryType,
    IntegralType,
    NumericType,
    StringType,
    StructField,
    TimestampType,
)

from tallyhouse.functions.columns import inline_rows, to_column
from tallyhouse.functions.matching import MatchKeyFn, exact
from tallyhouse.functions.numbers import nan_to_null, safe_divide
from tallyhouse.operators.cleaning import is_blank
from tallyhouse.operators.joins import MAX_HOT_KEYS
from tallyhouse.shipping import ship_library
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import estimate_frequent_rows, repartition_by_row_count

_COUNTS = ("known_rows", "key_count", "violations", "fillable_rows")
_MISSING = 0
_SHARD_CELLS = 2**21
_HOT_ROWS = 20_000

# Fields of a partial aggregate of value column ``v`` over rows that have a key in column ``k``.
# ``known``, ``majority`` and ``gaps`` count rows with any value, the most frequent value and no
# value; ``values`` is the distinct count. Each record covers either some values of one hot ``key``
# or all ``keys`` of a ``shard``, in which case ``gaps`` counts only the fillable rows.
_TALLY = ("k", "v", "key", "shard", "keys", "known", "majority", "gaps", "values")


def column_dependencies(df: DataFrame, match: MatchKeyFn = exact) -> DataFrame:
    """Measure the functional dependency for each (key, value) column pair of a flat table.

    Nulls, NaN, empty strings and zeros are treated as missing. Output metrics:

    - known_rows: rows that have both a key and a value.
    - key_count: distinct keys among those rows.
    - violations: the minimum number of those rows to remove so that each key has one value.
    - strength: the fraction of known rows, beyond the first per key, that are not violations.
    - fillable_rows: rows with a missing value whose key maps to exactly one value.
    """
    row_count = df.count()
    encoded_df = materialize(_encode_rows(df, match, row_count), "codes")
    cells_df = encoded_df.select(
        posexplode(array(*encoded_df.columns)).alias("k", "key")
    )
    hot = [[] for _ in df.columns]
    keys_df = cells_df.filter(F.col("key") != _MISSING)
    for k, key in estimate_frequent_rows(
        keys_df, _HOT_ROWS, MAX_HOT_KEYS * len(hot)
    ).collect():
        hot[k].append(key)

    partial_counts = _count_sharded_pairs(encoded_df, hot, row_count).unionByName(
        _count_hot_pairs(encoded_df, hot), allowMissingColumns=True
    )
    merged_counts = partial_counts.groupBy("k", "v", "key", "shard").agg(
        F.max("majority").alias("majority"),
        *[F.sum(name).alias(name) for name in ("keys", "known", "gaps", "values")],
    )
    known_rows = F.col("known")
    metrics_df = merged_counts.groupBy("k", "v").agg(
        F.sum(known_rows).alias("known_rows"),
        F.sum(coalesce("keys", least(known_rows, lit(1)))).alias("key_count"),
        F.sum(known_rows - F.col("majority")).alias("violations"),
        F.sum(when(F.col("values") == 1, F.col("gaps"))).alias("fillable_rows"),
    )

    column_pairs = [
        (*a, *b) for a, b in itertools.permutations(enumerate(df.columns), 2)
    ]
    schema = "k int, key_column string, v int, value_column string"
    column_pairs_df = create_small_table(df.sparkSession, column_pairs, schema)
    strength = 1 - safe_divide("violations", F.col("known_rows") - F.col("key_count"))
    report_df = column_pairs_df.join(metrics_df, ["k", "v"], "left").fillna(
        0, subset=_COUNTS
    )
    return report_df.select(
        "key_column",
        "value_column",
        *_COUNTS[:3],
        strength.alias("strength"),
        "fillable_rows",
    )


def _count_hot_pairs(encoded_df: DataFrame, hot: Sequence[list[int]]) -> DataFrame:
    """Compute partial counts for each hot key and each co-occurring hot or missing value."""
    codes = [F.col(name) for name in encoded_df.columns]
    masked_codes = [
        when(code.isin(_MISSING, *hot_codes), code)
        for code, hot_codes in zip(codes, hot, strict=True)
    ]
    counts_df = (
        encoded_df.select(array(*masked_codes).alias("codes"))
        .select("codes", posexplode("codes").alias("k", "key"))
        .filter(F.col("key") != _MISSING)
        .select("k", "key", posexplode("codes").alias("v", "value"))
        .filter("k <> v AND value IS NOT NULL")
        .groupBy("k", "v", "key", "value")
        .count()
    )
    has_value = (F.col("value") != _MISSING).cast("long")
    known_rows = F.col("count") * has_value
    count_cols = {
        "known": known_rows,
        "majority": known_rows,
        "gaps": F.col("count") - known_rows,
        "values": has_value,
    }
    return counts_df.withColumns(count_cols).drop("value", "count")


def _count_sharded_pairs(
    encoded_df: DataFrame, hot: Sequence[list[int]], rows: int
) -> DataFrame:
    """Compute partial counts for cell pairs where at least one cell is neither hot nor missing."""
    col_names = encoded_df.columns
    num_shards = rows * len(col_names) // _SHARD_CELLS + 1
    shard_ids = [
        when(
            ~F.col(name).isin(_MISSING, *hot_codes),
            pmod(xxhash64(name), num_shards) + k * num_shards,
        )
        for k, (name, hot_codes) in enumerate(zip(col_names, hot, strict=True))
    ]
    sharded_df = encoded_df.withColumn("shard", explode(array(*shard_ids))).dropna(
        subset="shard"
    )

    def count_pairs(table: pa.Table) -> pa.Table:
        shard_id = table["shard"][0].as_py()
        return _count_pairs_in_shard(
            table.select(col_names), shard_id, shard_id // num_shards, hot
        )

    ship_library(encoded_df.sparkSession)
    grouped = repartition_by_row_count(
        sharded_df, rows * len(col_names), "shard"
    ).groupBy("shard")
    return grouped.applyInArrow(
        count_pairs, ", ".join(f"`{name}` long" for name in _TALLY)
    )


def _count_pairs_in_shard(
    table: pa.Table, shard_id: int, k: int, hot: Sequence[list[int]]
) -> pa.Table:
    """Count pairs in one shard of column ``k``, using its codes as keys and as hot keys' values."""
    encoded_cols = [col.combine_chunks().dictionary_encode() for col in table.columns]
    shifted_keys = encoded_cols[k].indices.to_numpy().astype(np.int64) << 32
    records = []
    for v, value_col in enumerate(encoded_cols):
        if v == k:
            continue
        packed_pairs, counts = np.unique(
            shifted_keys | value_col.indices.to_numpy(), return_counts=True
        )
        codes = value_col.dictionary.to_numpy()
        value_indices = packed_pairs & 0xFFFFFFFF
        non_missing_counts = counts * (codes[value_indices] != _MISSING)
        known_rows, majority_rows, distinct_counts = _aggregate_counts_by_key(
            packed_pairs >> 32, non_missing_counts
        )
        fillable_rows = (counts - non_missing_counts)[
            distinct_counts[packed_pairs >> 32] == 1
        ].sum()
        key_count = np.count_nonzero(known_rows)
        records.append(
            (
                k,
                v,
                None,
                shard_id,
                key_count,
                known_rows.sum(),
                majority_rows.sum(),
                fillable_rows,
                1,
            )
        )
        if hot[v]:
            known_rows, majority_rows, distinct_counts = _aggregate_counts_by_key(
                value_indices, counts
            )
            for i in np.flatnonzero(np.isin(codes, hot[v])):
                records.append(
                    (
                        v,
                        k,
                        codes[i],
                        None,
                        None,
                        known_rows[i],
                        majority_rows[i],
                        0,
                        distinct_counts[i],
                    )
                )
    arrays = [
        pa.array([record[i] for record in records], pa.int64())
        for i in range(len(_TALLY))
    ]
    return pa.table(arrays, names=_TALLY)


def _aggregate_counts_by_key(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Return the sum, maximum and number of non-zero ``counts`` for each zero-based key."""
    stats = np.zeros((3, keys.max() + 1), np.int64)
    np.add.at(stats[0], keys, counts)
    np.maximum.at(stats[1], keys, counts)
    np.add.at(stats[2], keys, np.sign(counts))
    return stats


def _encode_rows(df: DataFrame, match: MatchKeyFn, rows: int) -> DataFrame:
    """Encode every value as an integer, using ``_MISSING`` for missing values.

    This avoids repeating string comparisons for each column pair. Integers keep their own value.
    """
    col_names = [f"c{i}" for i in range(len(df.columns))]
    text_indices = [
        i
        for i, field in enumerate(df.schema)
        if not isinstance(field.dataType, IntegralType)
    ]
    cast_cols = [
        (
            _as_text(field)
            if i in text_indices
            else zeroifnull(to_column(field.name).cast("long"))
        )
        for i, field in enumerate(df.schema)
    ]
    cast_df = df.select(cast_cols).toDF(*col_names)
    if not text_indices:
        return cast_df

    indexed_df = materialize(
        cast_df.withColumn("_row", monotonically_increasing_id() + 1), "rows"
    )
    cells_df = indexed_df.select(
        "_row",
        inline_rows({"place": i, "text": F.col(col_names[i])} for i in text_indices),
    )
    encoded_df = _encode_cells(cells_df.dropna(), match, rows * len(text_indices))
    pivot_exprs = [
        F.max(when(F.col("place") == i, F.col("code"))).alias(col_names[i])
        for i in text_indices
    ]
    text_codes_df = (
        repartition_by_row_count(encoded_df, rows, "_row")
        .groupBy("_row")
        .agg(*pivot_exprs)
    )
    integers_df = repartition_by_row_count(
        indexed_df.drop(*[col_names[i] for i in text_indices]), rows, "_row"
    )
    joined_df = integers_df.join(text_codes_df.hint("shuffle_hash"), "_row", "left")
    return joined_df.select(col_names).fillna(_MISSING)


def _encode_cells(cells_df: DataFrame, match: MatchKeyFn, count: int) -> DataFrame:
    """Return each cell's ``_row``, column index (``place``) and integer ``code``.

    Matching strings in the same column share a code. Each hot string is compared only once, via a
    placeholder row with a negative ID. The minimum row ID becomes the code, so the codes of all
    hot strings can be computed from the placeholders alone.
    """
    code = F.min("_row").over(Window.partitionBy("place", match("text"))).alias("code")
    hot_values_df = estimate_frequent_rows(
        cells_df.drop("_row"), _HOT_ROWS, 16 * MAX_HOT_KEYS
    )
    placeholders_df = materialize(
        hot_values_df.withColumn("_row", -1 - monotonically_increasing_id()), "hot"
    )
    hot_codes_df = broadcast(placeholders_df.select("place", "text", code))

    remaining_df = cells_df.join(
        hot_codes_df, ["place", "text"], "left_anti"
    ).unionByName(placeholders_df)
    encoded_df = repartition_by_row_count(
        remaining_df, count, "place", match("text")
    ).select("_row", "place", code)
    encoded_hot_df = cells_df.join(hot_codes_df, ["place", "text"]).drop("text")
    return encoded_df.filter(F.col("_row") > 0).unionByName(encoded_hot_df)


def _as_text(field: StructField) -> Column:
    """Cast a column to string, keeping distinct values distinct. Missing values become null."""
    value = nan_to_null(field)
    if isinstance(field.dataType, StringType | NumericType):
        value = when(~is_blank(field), value)
    elif isinstance(field.dataType, TimestampType):
        value = unix_micros(value)
    elif isinstance(field.dataType, BinaryType):
        value = F.hex(value)
    return value.cast("string")

"""Detect each file's license from its text, falling back to the nearest ancestor license file.

Text is matched to templates by cosine similarity of sparse TF-IDF vectors, computed with a join on
terms. The implementation uses only DataFrame operations.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    count,
    explode,
    expr,
    get,
    greatest,
    inline,
    lit,
    ln,
    lower,
    max_by,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    transform,
    try_element_at,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import materialize_and_join, to_unique_documents
from tallyhouse.llm.license_templates import ALL_RIGHTS_RESERVED, TEMPLATES
from tallyhouse.sources.tables import create_small_table
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier

# The SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)^((un)?licen[cs]e|copying)(-[\w-]+(\.\d+)*)?(\.(md|rst|txt|lesser))?$"
)
# A notice is a block comment, a run of comment lines or a plain line containing a license keyword.
_PASSAGE_PATTERN = (
    r"(?m)^[ \t]*+/\*(?:[^*]++|\*(?!/))*+\*/|(?:^[ \t]*+(?:#|//|\*|--|;).*+\R?)++|.++"
)
_LICENSE_KEYWORDS = (
    "copyright",
    "creative commons",
    "gpl",
    "licenc",
    "licens",
    "permission",
    "public domain",
    "redistribut",
    "rights reserved",
)
_TERM_PATTERN = r"\p{L}++|\d++(?:\.\d++)?"


def scan_licenses(
    files: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    min_similarity: float = 0.5,
) -> DataFrame:
    """Detect the license of each file, given as a row of ``doc_id``, ``path`` and ``text``.

    Every notice in a file is matched, regardless of position. A license file, such as ``LICENSE``
    or ``COPYING.txt``, is also matched as a whole and by paragraph. A file without a match inherits
    from the nearest folder, its own or an ancestor, that contains a license file. If that file is
    not recognized, the license is ``NOASSERTION``.

    Returns ``doc_id``, ``path``, ``license``, ``similarity``, ``origin`` (``license_file``,
    ``header`` or ``inherited``) and the ``source_id`` of the file that declares the license. The
    last four are null if no license applies. Ties are broken by license name, then by lowest id.

    A file with null or empty text declares no license but can inherit one; a file without a path
    cannot inherit. Empty input returns no rows. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    parsed_files = materialize(
        _extract_passages(to_unique_documents(files, "path")), "passages"
    )
    passages = parsed_files.select("doc_id", explode("passages").alias("passage"))
    matches = _match_templates(
        passages.select("passage").distinct(), templates, min_similarity
    )
    file_matches = materialize_and_join(
        passages.select("doc_id", xxhash64("passage").alias("key")), matches, "key"
    )
    file_matches = file_matches.groupBy("doc_id").agg(F.min("match").alias("match"))

    unknown_match = when(
        col("is_license"), _match_struct(lit(UNKNOWN_LICENSE), lit(None).cast("double"))
    )
    direct_match = coalesce("match", unknown_match).withField(
        "source_id", col("doc_id")
    )
    annotated_files = materialize_and_join(
        parsed_files.drop("passages"), file_matches, "doc_id", "left"
    ).withColumn("own", direct_match)
    resolved = materialize_and_join(
        annotated_files, _resolve_folder_licenses(annotated_files), "folder", "left"
    )

    effective_match = coalesce("own", "inherited")
    origin = (
        when(col("is_license"), "license_file")
        .when(col("own").isNotNull(), "header")
        .when(col("inherited").isNotNull(), "inherited")
    )
    return resolved.select(
        "doc_id",
        "path",
        effective_match.license.alias("license"),
        (-effective_match.rank).alias("similarity"),
        origin.alias("origin"),
        effective_match.source_id.alias("source_id"),
    )


def _extract_passages(files: DataFrame) -> DataFrame:
    """Extract each file's folder and candidate passages, and flag license files."""
    path_parts = F.filter(split("path", "/"), lambda part: ~part.isin("", "."))
    files_with_parts = add_optimization_barrier(
        files.select("doc_id", "path", "text", path_parts.alias("parts"))
    )
    folder = array_join(F.slice("parts", 1, greatest(size("parts") - 1, lit(0))), "/")
    is_license = coalesce(
        try_element_at("parts", lit(-1)).rlike(_LICENSE_FILE_PATTERN), lit(False)
    )

    def has_license_keyword(text: Column) -> Column:
        initials = "".join(keyword[0] for keyword in _LICENSE_KEYWORDS)
        return text.rlike(f"(?i)(?=[{initials}])(?:{'|'.join(_LICENSE_KEYWORDS)})")

    paragraphs = array_append(split("text", r"\n\s*\n"), col("text"))
    notices = regexp_extract_all("text", lit(_PASSAGE_PATTERN), 0)
    passages = concat(notices, when(is_license, paragraphs).otherwise(array()))
    passages = F.filter(passages, has_license_keyword)
    return files_with_parts.select(
        "doc_id",
        "path",
        folder.alias("folder"),
        is_license.alias("is_license"),
        when(has_license_keyword(col("text")), array_distinct(passages)).alias(
            "passages"
        ),
    )


def _compute_term_frequencies(
    df: DataFrame, text_col: str, *key_cols: str
) -> DataFrame:
    """Compute the log-scaled term frequency ``tf`` of each text's unigrams and bigrams."""
    words = regexp_extract_all(lower(text_col), lit(_TERM_PATTERN), 0).alias("words")
    bigrams = transform(
        "words", lambda word, i: concat(word, lit(" "), get("words", i + 1))
    )
    terms = explode(concat("words", array_compact(bigrams))).alias("term")
    grouped = (
        add_optimization_barrier(df.select(*key_cols, words))
        .select(*key_cols, terms)
        .groupBy(*key_cols, "term")
    )
    return grouped.agg((1 + ln(count("*"))).alias("tf"))


def _build_template_index(
    spark: SparkSession, templates: Mapping[str, Sequence[str]]
) -> tuple[DataFrame, Column]:
    """Return an inverted index of ``idf`` and L2-normalized template weights, and a default IDF."""
    template_texts = [
        (name, text)
        for name, texts in templates.items()
        for text in (*texts, f"SPDX-License-Identifier: {name}")
    ]
    rows = [(template_id, *entry) for template_id, entry in enumerate(template_texts)]
    templates_df = create_small_table(
        spark, rows, "template int, license string, text string"
    )

    def idf(license_count: Column) -> Column:
        return ln(1 + len(templates) / license_count)

    license_count = size(collect_set("license").over(Window.partitionBy("term")))
    weighted = _compute_term_frequencies(
        templates_df, "text", "template", "license"
    ).withColumn("idf", idf(license_count))
    weight = col("tf") * col("idf")
    normalized_weight = weight / sqrt(
        F.sum(weight * weight).over(Window.partitionBy("template"))
    )
    index = weighted.withColumn("unit", normalized_weight).groupBy("term", "idf")
    postings = collect_list(struct("template", "license", "unit")).alias("uses")
    # Out-of-vocabulary terms, such as names and years, do not help distinguish between licenses.
    return index.agg(postings), idf(lit(len(templates) ** 0.5))


def _match_templates(
    passages: DataFrame, templates: Mapping[str, Sequence[str]], min_similarity: float
) -> DataFrame:
    """Return the best ``match`` per passage hash ``key``, omitting unmatched passages."""
    index, default_idf = _build_template_index(passages.sparkSession, templates)
    terms = _compute_term_frequencies(
        passages.withColumn("key", xxhash64("passage")), "passage", "key"
    )
    weight = col("tf") * coalesce("idf", default_idf)
    vectors = materialize_and_join(
        terms, index, "term", "left", spread_by="key"
    ).withColumn("weight", weight)
    norms = vectors.groupBy("key").agg(sqrt(F.sum(col("weight") ** 2)).alias("norm"))
    shared_terms = vectors.select("key", "weight", inline("uses")).groupBy(
        "key", "template", "license"
    )
    dot_products = shared_terms.agg(F.sum(col("weight") * col("unit")).alias("product"))
    cosine = F.round(col("product") / col("norm"), 9)
    matches = dot_products.join(norms, "key").filter(cosine >= min_similarity)
    return matches.groupBy("key").agg(
        F.min(_match_struct(col("license"), cosine)).alias("match")
    )


def _match_struct(name: Column, similarity: Column) -> Column:
    """Build a match struct ordered so that the minimum is the best match."""
    tier = (
        when(name == UNKNOWN_LICENSE, 2)
        .when(name == ALL_RIGHTS_RESERVED, 1)
        .otherwise(0)
    )
    return struct(
        tier.alias("tier"), (-similarity).alias("rank"), name.alias("license")
    )


def _resolve_folder_licenses(files: DataFrame) -> DataFrame:
    """Resolve each folder's ``inherited`` license from the nearest license file at or above it."""
    folder_licenses = files.filter("is_license").groupBy(
        col("folder").alias("ancestor")
    )
    folder_licenses = folder_licenses.agg(F.min("own").alias("own"))
    depths = explode(sequence(lit(0), size(split("folder", "/")))).alias("depth")
    ancestors = files.select("folder").dropna().distinct().select("folder", depths)
    ancestors = ancestors.withColumn(
        "ancestor", expr("substring_index(folder, '/', depth)")
    )
    licensed_ancestors = materialize_and_join(
        ancestors, folder_licenses, "ancestor", spread_by="folder"
    )
    return licensed_ancestors.groupBy("folder").agg(
        max_by("own", "depth").alias("inherited")
    )

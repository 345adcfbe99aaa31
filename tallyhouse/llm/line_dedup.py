"""Remove lines whose template recurs across documents, such as footers with a date or a name.

Lines are parsed with a fixed-depth tree, following He, Zhu, Zheng and Lyu, "Drain: an online log
parsing approach with fixed depth tree" (2017): they are grouped by token count, then by leading
tokens. Drain merges a leaf's lines in arrival order. This module uses per-token voting instead, so
templates are independent of row order and no leaf has to fit in a single task.

If voting yields no template for a line, the line itself is used, with obviously variable tokens
masked. A line with too few literal tokens, or whose template is too rare, can still be matched as
an exact duplicate.
"""

import dataclasses

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_remove,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    element_at,
    get,
    greatest,
    inline,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from tallyhouse.llm.corpus import (
    materialize_and_join,
    to_unique_documents,
    clear_record_text,
)
from tallyhouse.sources.workspace import materialize
from tallyhouse.tuning import add_optimization_barrier, evaluate_once

WILDCARD = "<*>"
_TOKEN_PATTERN = r"[^\x20\x09-\x0D]+"
# Tokens that are always treated as variable: numbers, dates, ids, email addresses and URLs.
_VARIABLE_PATTERN = r"[0-9@]|://"


@dataclasses.dataclass(frozen=True)
class TemplateTree:
    """Settings for mining line templates and deciding when a template is recurring."""

    # The number of tree levels below the token count level.
    leading_tokens: int = 3
    # Minimum fraction of a line's tokens that must stay literal in its template. It also applies to
    # the words after the leading tokens, so a common prefix alone does not form a template.
    similarity: float = 0.5
    # Minimum number of distinct documents containing a template. Exact duplicates count once.
    min_documents: int = 2
    # Minimum number of documents that must agree on a token before neighboring words can be treated
    # as variable fields.
    min_votes: int = 5
    # Lines with fewer tokens can be similar by chance, so unless they match exactly, their template
    # must appear in at least ``min_votes`` documents.
    long_tokens: int = 10


def find_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree()
) -> DataFrame:
    """Find lines whose template recurs across documents.

    Returns ``doc_id``, zero-based ``line_no``, ``template`` and ``is_first``. ``is_first`` flags
    the lines of the lowest-id document containing the template, and of its exact duplicates.
    """
    return _find_recurring_lines(to_unique_documents(docs), tree)


def drop_recurring_lines(
    docs: DataFrame, tree: TemplateTree = TemplateTree(), keep_first: bool = False
) -> DataFrame:
    """Remove lines with recurring templates; ``keep_first`` retains those flagged ``is_first``.

    Returns one row per document with ``doc_id``, the remaining ``text``, ``n_lines``, ``n_dropped``
    and ``record`` (the input row with its text set to null). Blank lines are kept, as are lines
    that repeat only within a document or its exact duplicates. Null text becomes an empty string,
    and empty input returns no rows. Rows with a null id are dropped, rows are deduplicated by id,
    and other columns are passed through.
    """
    unique_docs = to_unique_documents(docs)
    lines_to_drop = _find_recurring_lines(unique_docs, tree)
    if keep_first:
        lines_to_drop = lines_to_drop.filter(~col("is_first"))
    dropped_by_doc = lines_to_drop.groupBy("doc_id").agg(
        collect_list("line_no").alias("dropped")
    )
    annotated_docs = materialize_and_join(
        clear_record_text(unique_docs, docs.columns), dropped_by_doc, "doc_id", "left"
    ).withColumns(
        {
            "lines": evaluate_once(split("text", "\n")),
            "dropped": coalesce("dropped", array()),
        }
    )
    retained_idx = array_except(sequence(lit(0), size("lines") - 1), "dropped")
    return annotated_docs.select(
        "doc_id",
        array_join(transform(retained_idx, lambda i: get("lines", i)), "\n").alias(
            "text"
        ),
        size("lines").cast("long").alias("n_lines"),
        size("dropped").cast("long").alias("n_dropped"),
        "record",
    )


def _find_recurring_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    variants = _build_line_variants(_find_candidate_lines(docs, tree), tree)
    variant_docs = variants.groupBy("key", "needed", "content").agg(
        F.min("doc_id").alias("doc_id")
    )
    doc_frequencies = variant_docs.groupBy("key", "needed").agg(
        count("*").alias("documents"), min_by("content", "doc_id").alias("first")
    )
    recurring = doc_frequencies.filter(col("documents") >= col("needed")).select(
        "key", "first"
    )
    matches_by_line = materialize_and_join(variants, recurring, "key").groupBy(
        "doc_id", "line_no"
    )
    return matches_by_line.agg(
        min_by("template", "is_verbatim").alias("template"),
        min_by(col("content") == col("first"), "is_verbatim").alias("is_first"),
    )


def _build_line_variants(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return a verbatim variant of each line, plus a templated variant if it has a template.

    ``key`` is the variant's hash. A variant recurs if at least ``needed`` documents contain it.
    """
    num_tokens = size("tokens")
    num_literals = size(array_remove("tokens", WILDCARD))
    short_line_min_docs = max(tree.min_documents, tree.min_votes)
    masked = lines.select(
        "doc_id",
        "line_no",
        "content",
        "form",
        array_join("tokens", " ").alias("masked"),
        (num_literals >= greatest(num_tokens * tree.similarity, lit(1))).alias(
            "has_core"
        ),
        when(num_tokens < tree.long_tokens, short_line_min_docs)
        .otherwise(tree.min_documents)
        .alias("needed"),
    )
    templates = _mine_templates(lines.filter("is_busy"), tree).withColumn(
        "key", xxhash64("template")
    )
    templated = materialize_and_join(
        masked.filter("has_core"), templates, "form", "left"
    ).withColumns(
        {
            "template": coalesce("template", "masked"),
            "key": coalesce("key", "form"),
            "is_verbatim": lit(False),
        }
    )
    verbatim = lines.select(
        "doc_id",
        "line_no",
        "content",
        col("wording").alias("template"),
        xxhash64("form", "wording").alias("key"),
        lit(tree.min_documents).alias("needed"),
        lit(True).alias("is_verbatim"),
    )
    return verbatim.unionByName(templated.select(verbatim.columns))


def _find_candidate_lines(docs: DataFrame, tree: TemplateTree) -> DataFrame:
    """Assign each line to a tree leaf and return the lines with a frequent form or leaf.

    Most prose has neither, so its text stays out of line-level shuffles. ``form`` is a hash of the
    masked ``tokens``, ``wording`` is the unmasked text, and ``content`` hashes the whole document.
    """
    lines = docs.select(
        "doc_id", posexplode(split("text", "\n")).alias("line_no", "line")
    )
    tokenized = add_optimization_barrier(
        lines.select(
            "doc_id", "line_no", _mask_variable_tokens(col("line")).alias("tokens")
        )
    )
    line_hashes = tokenized.filter(size("tokens") > 0).select(
        "doc_id",
        "line_no",
        xxhash64(size("tokens"), F.slice("tokens", 1, tree.leading_tokens)).alias(
            "leaf"
        ),
        xxhash64(array_join("tokens", " ")).alias("form"),
    )
    line_hashes = materialize(line_hashes, "leaves")

    def find_frequent_keys(key_col: str, min_count: int, flag_col: str) -> DataFrame:
        key_counts = (
            line_hashes.groupBy(key_col).count().filter(col("count") >= min_count)
        )
        return key_counts.select(key_col, lit(True).alias(flag_col))

    candidates = materialize_and_join(
        line_hashes,
        find_frequent_keys("leaf", tree.min_votes, "is_busy"),
        "leaf",
        "left",
    )
    candidates = materialize_and_join(
        candidates,
        find_frequent_keys("form", tree.min_documents, "is_shared"),
        "form",
        "left",
    )
    candidates = candidates.filter(col("is_busy") | col("is_shared")).groupBy("doc_id")
    line_struct = struct("line_no", "leaf", "form", "is_busy")
    candidates = candidates.agg(collect_list(line_struct).alias("wanted"))
    source_docs = materialize_and_join(
        docs.select("doc_id", "text"), candidates, "doc_id"
    ).select(
        "doc_id",
        "wanted",
        xxhash64("text").alias("content"),
        split("text", "\n").alias("lines"),
    )

    def with_tokens(line: Column) -> Column:
        text = get("lines", line.line_no)
        normalized_text = array_join(_tokenize_line(text), " ")
        return line.withField("tokens", _mask_variable_tokens(text)).withField(
            "wording", normalized_text
        )

    candidate_lines = add_optimization_barrier(source_docs).select(
        "doc_id", "content", inline(transform("wanted", with_tokens))
    )
    return materialize(candidate_lines, "lines")


def _mine_templates(lines: DataFrame, tree: TemplateTree) -> DataFrame:
    """Return the ``template`` of each ``form`` that retains enough literal tokens.

    A token's vote count is the number of documents with that token at the same position in the same
    leaf. A form's *core* is its highest-voted tokens, as many as the similarity threshold requires.
    Tokens with less than half the core's lowest vote count are treated as variable fields, even if
    their values are themselves common.
    """
    doc_counts = lines.groupBy("leaf", "form").agg(
        count_distinct("content").alias("texts")
    )
    forms = (
        lines.select("leaf", "form", "tokens")
        .distinct()
        .join(doc_counts, ["leaf", "form"])
    )
    fields = forms.select(
        "leaf", "form", "texts", posexplode("tokens").alias("place", "token")
    )
    fields = materialize(
        fields.withColumn("field", xxhash64("leaf", "place", "token")), "fields"
    )
    votes = fields.filter(col("token") != WILDCARD).groupBy("field")
    votes = votes.agg(F.sum("texts").alias("votes")).filter(
        col("votes") >= tree.min_documents
    )

    fields_with_votes = materialize_and_join(
        fields, votes, "field", "left", spread_by="form"
    ).fillna({"votes": 0})
    fields_by_form = fields_with_votes.groupBy("form").agg(
        sort_array(collect_list(struct("place", "token", "votes"))).alias("fields")
    )
    min_core_votes = element_at(sort_array("fields.votes", asc=False), _core_size(tree))
    supported_forms = add_optimization_barrier(
        fields_by_form.withColumn("core", min_core_votes)
    ).filter(col("core") > 0)

    def mask_infrequent_token(field: Column) -> Column:
        return when(2 * field.votes >= col("core"), field.token).otherwise(WILDCARD)

    template = array_join(transform("fields", mask_infrequent_token), " ")
    return supported_forms.select("form", template.alias("template"))


def _core_size(tree: TemplateTree) -> Column:
    literals = F.filter("fields", lambda field: field.token != WILDCARD)
    num_suffix_literals = size(
        F.filter(literals, lambda field: field.place >= tree.leading_tokens)
    )
    min_for_line = ceil(size("fields") * tree.similarity)
    min_for_suffix = (
        size(literals)
        - num_suffix_literals
        + ceil(num_suffix_literals * tree.similarity)
    )
    return greatest(min_for_line, min_for_suffix, lit(1)).cast("int")


def _tokenize_line(line: Column) -> Column:
    return regexp_extract_all(line, lit(_TOKEN_PATTERN), 0)


def _mask_variable_tokens(line: Column) -> Column:
    def mask(token: Column) -> Column:
        return when(token.rlike(_VARIABLE_PATTERN), WILDCARD).otherwise(token)

    return when(
        line.rlike(_VARIABLE_PATTERN), transform(_tokenize_line(line), mask)
    ).otherwise(_tokenize_line(line))

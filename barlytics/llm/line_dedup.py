"""Template-based removal of boilerplate lines, using only built-in Spark functions.

Lines are parsed like log messages in He et al., "Drain: an online log parsing approach with
fixed depth tree" (2017). A line's path in the parse tree is its token count followed by its leading
tokens. A *field*, a run of visible ASCII containing a digit, is masked up front; in scripts written
without spaces this masks only the number, not the surrounding sentence. The tree is implemented as
a group-by, and templates within a leaf are derived from counts so that they do not depend on line
order: each line keeps the tokens with the highest document frequency at their position in the leaf,
and the rest become ``<*>``.

A template must contain a letter. Lines whose template would not, such as a URL or a row of numbers,
are never generalised and only match verbatim.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    element_at,
    explode,
    least,
    lit,
    md5,
    octet_length,
    posexplode,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring_index,
    transform,
    trim,
    unhex,
    when,
    xxhash64,
)

from barlytics.llm.documents import keyed_texts, let, join_findings
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.session import materialize

WILDCARD = "<*>"


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template extraction and boilerplate detection.

    ``depth`` is the number of leading tokens that determine the leaf. ``similarity`` is the minimum
    fraction of a line's remaining tokens kept in its template. A template is recurring if it
    appears in at least ``min_documents`` documents.
    """

    depth: int = 3
    similarity: float = 0.5
    min_documents: int = 5

    def __post_init__(self) -> None:
        if self.depth < 1 or not 0 < self.similarity <= 1 or self.min_documents < 2:
            raise ValueError(
                "need depth >= 1, 0 < similarity <= 1 and min_documents >= 2"
            )


def drop_recurring_lines(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Remove lines that match a recurring template.

    Returns ``doc_id``, the remaining ``text``, ``n_lines`` and the ``dropped`` line numbers for
    each row. Lines are split on line feeds and numbered from 0. Matching lines are removed from
    every document, so deduplicate documents first if one copy should be kept. Blank lines are kept,
    as are lines that repeat only within one document.

    Null text is treated as empty, and very long texts and lines are parsed in full. Duplicate rows
    are all returned but count as one document. Rows with a null id count like any other. Other
    columns are ignored regardless of their names. Empty input gives empty output.
    """
    dropped_numbers = sort_array(collect_set("number")).alias("dropped")
    joined = join_findings(
        documents,
        _find_recurring_lines(documents, settings).groupBy("key").agg(dropped_numbers),
    )

    def remove_dropped_lines(lines: Column) -> Column:
        kept_numbers = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(transform(kept_numbers, lambda number: lines[number]), "\n")

    text = col("text")
    cleaned_text = let(split(text, "\n"), remove_dropped_lines)
    n_line_feeds = octet_length(text) - octet_length(replace(text, lit("\n")))
    return joined.select(
        "key.doc_id",
        when(col("dropped").isNull(), text).otherwise(cleaned_text).alias("text"),
        (n_line_feeds + 1).alias("n_lines"),
        coalesce("dropped", array()).alias("dropped"),
    )


def recurring_templates(
    documents: DataFrame, settings: TemplateSettings = TemplateSettings()
) -> DataFrame:
    """Return each ``template`` that :func:`drop_recurring_lines` drops, with ``n_documents``."""
    return (
        _find_recurring_lines(documents, settings)
        .select("template", "n_documents")
        .distinct()
    )


def _find_recurring_lines(
    documents: DataFrame, settings: TemplateSettings
) -> DataFrame:
    lines = materialize(_filter_candidate_lines(keyed_texts(documents), settings))
    count_aggs = (count_distinct("key").alias("n_documents"), count("*").alias("count"))
    shapes = materialize(lines.groupBy("leaf", "shape").agg(*count_aggs))
    hashed_lines = lines.select("key", "number", _shape_id())
    parsed = broadcast_or_salted_join(
        hashed_lines, _extract_templates(shapes, settings), ["shape_id"], "key"
    ).drop("count")
    templates = parsed.groupBy("template").agg(*count_aggs)
    recurring = templates.filter(col("n_documents") >= settings.min_documents)
    return broadcast_or_salted_join(parsed, recurring, ["template"], "key")


def _filter_candidate_lines(texts: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Keep lines whose leaf is large enough for a template to recur. Only these are shuffled."""
    lines = texts.select("key", posexplode(split("text", "\n")).alias("number", "line"))
    normalised = trim(regexp_replace("line", r"\s(?:\s++|(?<! ))", " "))
    lines = lines.withColumn("line", normalised)
    n_spaces = octet_length("line") - octet_length(replace("line", lit(" ")))
    leading_tokens = _mask_fields(substring_index("line", " ", settings.depth))
    # Explode a one-element array so that Spark does not parse the line again in the join filter.
    leaf_hash = when(col("line") != "", array(xxhash64(n_spaces, leading_tokens)))
    with_leaf = lines.withColumn("leaf", explode(leaf_hash))
    frequent_leaves = (
        with_leaf.groupBy("leaf").count().filter(col("count") >= settings.min_documents)
    )
    candidates = broadcast_or_salted_join(with_leaf, frequent_leaves, ["leaf"], "key")
    masked = candidates.withColumn("masked", _mask_fields(col("line")))
    shape = when(_has_letter(col("masked")), col("masked")).otherwise(col("line"))
    return masked.select("key", "number", "leaf", shape.alias("shape"))


def _mask_fields(line: Column) -> Column:
    return regexp_replace(line, "(?<![!-~])[!-/:-~]*+[0-9][!-~]*+", WILDCARD)


def _has_letter(line: Column) -> Column:
    return line.rlike(r"\p{L}")


def _shape_id() -> Column:
    return unhex(md5("shape")).alias("shape_id")


def _extract_templates(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Return the ``template`` of each distinct masked line that has enough frequent tokens."""
    tokens = shapes.select("*", _shape_id()).select(
        "leaf",
        "shape_id",
        "n_documents",
        col("count").alias("lines"),
        posexplode(split("shape", " ")).alias("place", "token"),
    )
    token_keys = ["leaf", "place", "token"]
    support = tokens.groupBy(token_keys).agg(
        F.sum("n_documents").alias("support"), count("*").alias("count")
    )
    frequent_tokens = support.filter(col("support") >= settings.min_documents)
    with_support = broadcast_or_salted_join(
        tokens, frequent_tokens, token_keys, "shape_id", "left"
    )
    lines = with_support.groupBy("shape_id", col("lines").alias("count")).agg(
        sort_array(collect_list(struct("place", "token", "support"))).alias("cells")
    )

    n_tokens = size("cells")
    n_retained = least(
        n_tokens,
        settings.depth + ceil((n_tokens - settings.depth) * settings.similarity),
    ).cast("int")
    sorted_support = sort_array("cells.support", asc=False)

    def build_template(min_support: Column) -> Column:
        def mask_rare_token(cell: Column) -> Column:
            return when(cell["support"] >= min_support, cell["token"]).otherwise(
                WILDCARD
            )

        candidate = array_join(transform("cells", mask_rare_token), " ")
        return when(min_support.isNotNull(), let(candidate, revert_if_no_letters))

    def revert_if_no_letters(candidate: Column) -> Column:
        return when(_has_letter(candidate), candidate).otherwise(
            array_join("cells.token", " ")
        )

    template = let(element_at(sorted_support, n_retained), build_template).alias(
        "template"
    )
    return lines.select("shape_id", "count", template).filter(
        col("template").isNotNull()
    )

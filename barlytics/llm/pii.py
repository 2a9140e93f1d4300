"""Sanitising personal data, and the terms that give it away, with built-in functions only.

The protected entities are the identifiers of :mod:`barlytics.llm.identifiers`. Masking one is not
enough while a nickname or a street that always comes with it stays in the text. Following Sanchez
and Batet, "C-sanitized: a privacy model for document redaction and sanitization" (2016), a term
``t`` discloses this share of an entity ``e``:

    PMI(e, t) / IC(e)  =  log(p(e | t) / p(e)) / -log p(e)

It is 0 for a term that is independent of the entity and 1 for a term that implies it. The
probabilities are shares of all documents of the corpus.

That share alone would condemn every word that happens to stay within the pages of one footer. So a
term must also carry enough information outright, judged by a lower confidence bound of p(e | t).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_max,
    bit_xor,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_distinct,
    decode,
    desc,
    encode,
    explode,
    format_string,
    greatest,
    lit,
    log,
    lower,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    sqrt,
    struct,
    substr,
    transform,
    try_divide,
    upper,
    when,
    xxhash64,
)

from barlytics.llm.documents import keyed_texts, let, join_findings
from barlytics.llm.identifiers import PATTERNS, find_identifiers, find_matches
from barlytics.llm.joins import broadcast_or_salted_join
from barlytics.operators.joins import broadcast_if_small, fits_broadcast
from barlytics.session import materialize

IDENTIFIER_KINDS = tuple(PATTERNS)
TERM_KINDS = ("generalised", "removed")

_WORD_CHARS = r"a-z\p{L}\p{M}\p{N}"


@dataclass(frozen=True)
class DisclosurePolicy:
    """Which terms count as giving an entity away.

    A term accompanies an entity in a document if it stands anywhere in its text, the identifier
    included. There is no evidence unless ``min_documents`` such documents have different texts,
    since a copy repeats every word of its original. From a disclosure of ``generalise_from`` the
    term gives way to its class, and from ``remove_from`` it goes without a trace.

    Either way the term must give the share ``min_information`` of the bits that single out one
    document of the corpus. For that, p(e | t) is taken ``doubt`` standard errors low, by Wilson's
    interval. At the default, no term counts for an entity that is in more documents than the square
    root of their total: such an address is a site's, not a person's.
    """

    generalise_from: float = 0.85
    remove_from: float = 0.97
    min_documents: int = 2
    min_information: float = 0.5
    doubt: float = 1.28


def sanitise(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """For each row: ``doc_id``, its ``spans`` and the ``sanitised`` text.

    A span has ``start`` and ``end`` in code points, a ``kind`` and its ``replacement``. Spans are
    ordered by start and may overlap. Terms are touched only in documents that hold the entity they
    disclose, so a document without personal data stays as it is. A null text is an empty one, and
    has no spans. A very long text is searched and edited whole. Repeated rows and rows without an
    id are each returned and each count in the statistics. An entity that is in every document
    carries no information, and no term discloses it. Other columns are ignored, whatever their
    names. An empty table gives an empty result.
    """
    return _sanitise_rows(documents, policy).select("key.doc_id", "spans", "sanitised")


def sanitise_texts(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The documents with all their columns, and ``text`` sanitised where it has spans."""
    cleaned = col("row").withField("text", col("sanitised"))
    row = when(size("spans") > 0, cleaned).otherwise(col("row"))
    return _sanitise_rows(documents, policy).select(row.alias("row")).select("row.*")


def term_disclosures(
    documents: DataFrame, policy: DisclosurePolicy = DisclosurePolicy()
) -> DataFrame:
    """The ``disclosure`` of each ``entity`` by each ``term`` that accompanies it often enough."""
    texts = keyed_texts(documents)
    mentions = _find_mentions(texts)
    disclosures = _compute_disclosures(
        texts, mentions, _find_recurring_entities(mentions, policy), policy
    )
    return disclosures.select("entity", "term", "disclosure")


def _sanitise_rows(documents: DataFrame, policy: DisclosurePolicy) -> DataFrame:
    texts = keyed_texts(documents)
    mentions = _find_mentions(texts)
    entities = _deduplicate_by_document_set(_find_recurring_entities(mentions, policy))
    revealing = _compute_disclosures(
        texts, mentions, entities, policy, at_least=policy.generalise_from
    )
    masked = mentions.withColumn("replacement", format_string("[%s]", upper("kind")))
    terms = _find_term_spans(
        texts, _compute_term_risks(texts, mentions, revealing), policy
    )
    spans = _spans_by_document(masked.unionByName(terms, allowMissingColumns=True))
    return join_findings(documents, spans).withColumns(
        {
            "sanitised": when(col("edits").isNull(), col("text")).otherwise(
                _apply_edits()
            ),
            "spans": coalesce("spans", array()),
        }
    )


def _find_mentions(texts: DataFrame) -> DataFrame:
    """The identifiers, each with the ``entity`` that all its spellings share."""
    is_number = col("kind").isin("card", "phone")
    name = when(is_number, regexp_replace("value", "[^0-9]", "")).otherwise(
        lower("value")
    )
    found = find_identifiers(texts)
    return materialize(found.withColumn("entity", concat_ws(":", "kind", name)))


def _extract_terms(text: Column) -> Column:
    return array_distinct(regexp_extract_all(text, lit(f"[{_WORD_CHARS}]++"), 0))


def _find_recurring_entities(
    mentions: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Each ``entity`` with enough holders for evidence, with their ``count`` and ``digest``."""
    holders = mentions.select("key", "repeats", "entity").distinct()
    digest = struct(*(bit_xor(xxhash64(lit(seed), "key")) for seed in (0, 1)))
    entities = holders.groupBy("entity").agg(
        F.sum("repeats").alias("count"),
        digest.alias("digest"),
        _has_min_support(policy),
    )
    return entities.filter("attested")


def _has_min_support(policy: DisclosurePolicy) -> Column:
    return (count_distinct("key.text_hash") >= policy.min_documents).alias("attested")


def _deduplicate_by_document_set(entities: DataFrame) -> DataFrame:
    """Entities of the very same documents are disclosed alike, so one stands for them all.

    Otherwise two copies of an address list would pair each address with each word of the list.
    """
    return entities.groupBy("count", "digest").agg(F.min("entity").alias("entity"))


def _compute_disclosures(
    texts: DataFrame,
    mentions: DataFrame,
    entities: DataFrame,
    policy: DisclosurePolicy,
    at_least: float | None = None,
) -> DataFrame:
    """The ``disclosure`` of ``entities`` by the terms of their holders.

    With ``at_least``, only pairs that reach it and carry the policy's information are returned.
    Reaching it takes ``with_term <= together / prior ** (1 - at_least)``, and ``together`` is at
    most the entity's ``count``. That gives each entity a ``ceiling``: a term in more documents
    cannot reveal it, and need not be paired with it.
    """
    total = max(1, texts.count())
    prior = col("count") / total
    telling_chance = prior * total**policy.min_information
    if at_least is not None:
        entities = entities.filter(telling_chance <= 1)
    ceiling = (
        lit(total) if at_least is None else ceil(col("count") / prior ** (1 - at_least))
    )
    in_reach = col("with_term") <= col("ceiling")

    holders = mentions.select("key", "entity").distinct()
    holders = broadcast_or_salted_join(
        holders, entities.select("entity", "count"), ["entity"], "key"
    )
    holders = materialize(holders.withColumn("ceiling", ceiling))
    by_document = materialize(
        holders.groupBy("key").agg(F.max("ceiling").alias("ceiling"))
    )
    term = explode(_extract_terms(lower("text"))).alias("term")
    words = texts.join(broadcast_if_small(by_document), "key").select(
        "key", "ceiling", term
    )

    wanted = words.groupBy("term").agg(
        count("*").alias("count"), F.max("ceiling").alias("ceiling")
    )
    wanted = materialize(wanted.filter(col("count") >= policy.min_documents))
    terms = texts.select(term)
    if fits_broadcast(wanted.select("term")):
        terms = terms.join(broadcast(wanted.select("term")), "term", "semi")
    by_term = (
        terms.groupBy("term").agg(count("*").alias("with_term")).join(wanted, "term")
    )

    words = broadcast_or_salted_join(
        words, by_term.filter(in_reach).drop("ceiling"), ["term"], "key"
    )
    words = words.filter(in_reach).select("key", "term", "with_term")
    pairs = words.join(broadcast_if_small(holders), "key").filter(in_reach)
    pairs = pairs.groupBy("entity", "count", "term", "with_term").agg(
        count("*").alias("together"), _has_min_support(policy)
    )
    pairs = pairs.filter("attested")
    gain = log(col("together") / col("with_term") / prior)
    found = pairs.withColumn("disclosure", try_divide(gain, -log(prior)))
    if at_least is None:
        return found
    chance = _wilson_lower_bound(col("together"), col("with_term"), policy.doubt)
    return found.filter((col("disclosure") >= at_least) & (chance >= telling_chance))


def _wilson_lower_bound(hits: Column, trials: Column, errors: float) -> Column:
    """The lower end of Wilson's interval for the share of hits."""
    margin = errors * sqrt(hits * (1 - hits / trials) + errors**2 / 4)
    return (hits + errors**2 / 2 - margin) / (trials + errors**2)


def _compute_term_risks(
    texts: DataFrame, mentions: DataFrame, revealing: DataFrame
) -> DataFrame:
    """Per ``key`` and word ``value``: the ``risk``, the most it discloses of the text's entities.

    A frequent entity can have any number of revealing terms, so the join starts from a document's
    own words. A term reveals an entity only by accompanying it in a good share of the term's
    documents, which keeps the matches in proportion to the pairs that were counted.
    """
    revealing = materialize(revealing)
    entities = revealing.select("entity", "count").distinct()
    holders = broadcast_or_salted_join(
        mentions.select("key", "entity").distinct(), entities, ["entity"], "key"
    )
    holders = materialize(holders.select("key", "entity"))
    exposed = texts.join(broadcast_if_small(holders.select("key")), "key", "semi")
    words = exposed.select("key", explode(_extract_terms(col("text"))).alias("value"))
    by_term = revealing.select(
        "term", "entity", "disclosure", col("with_term").alias("count")
    )
    matches = broadcast_or_salted_join(
        words.withColumn("term", lower("value")), by_term, ["term"], "key"
    )
    matches = matches.select("key", "entity", "value", "disclosure").distinct()
    held = matches.join(holders, ["key", "entity"], "semi")
    return materialize(
        held.groupBy("key", "value").agg(F.max("disclosure").alias("risk"))
    )


def _find_term_spans(
    texts: DataFrame, risks: DataFrame, policy: DisclosurePolicy
) -> DataFrame:
    """Every occurrence of the words that put their document at risk."""
    any_word = array_join(collect_list("value"), "|")
    pattern = format_string(f"(?<![{_WORD_CHARS}])(?:%s)(?![{_WORD_CHARS}])", any_word)
    patterns = materialize(risks.groupBy("key").agg(pattern.alias("pattern")))
    found = find_matches(
        texts.join(broadcast_if_small(patterns), "key"), {"term": col("pattern")}
    )
    found = found.join(risks, ["key", "value"])

    removed = col("risk") >= policy.remove_from
    replacement = (
        when(removed, "")
        .when(col("value").rlike(r"^\p{N}+$"), "[NUMBER]")
        .when(col("value").rlike(r"^\p{Lu}"), "[NAME]")
        .otherwise("[WORD]")
    )
    kind = when(removed, "removed").otherwise("generalised")
    return found.withColumns({"kind": kind, "replacement": replacement})


def _spans_by_document(spans: DataFrame) -> DataFrame:
    """Per ``key``: the ``spans``, less terms inside an identifier, and the ``edits`` they call for.

    An edit copies the text from ``covered`` to ``start``, and then its replacement.
    """
    is_term = col("kind").isin(*TERM_KINDS)
    in_order = Window.partitionBy("key").orderBy("start", desc("end"), is_term, "kind")
    covered = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    reaches_on = col("end") > col("covered")
    spans = spans.withColumn("covered", coalesce(covered, lit(0))).filter(
        reaches_on | ~is_term
    )
    span = struct("start", "end", "kind", "replacement")
    edit = when(reaches_on, struct("covered", "start", "replacement"))
    return spans.groupBy("key").agg(
        sort_array(collect_list(span)).alias("spans"),
        sort_array(collect_list(edit)).alias("edits"),
    )


def _apply_edits() -> Column:
    """Cuts are made in UTF-32, where reaching a position does not mean reading up to it."""
    byte_order_mark = lit(b"\x00\x00\xfe\xff")

    def apply(wide: Column, edit: Column) -> Column:
        kept = greatest(edit["start"] - edit["covered"], lit(0))
        copied = concat(byte_order_mark, wide.substr(4 * edit["covered"] + 1, 4 * kept))
        return concat(decode(copied, "UTF-32"), edit["replacement"])

    def apply_all(wide: Column) -> Column:
        return transform("edits", lambda edit: apply(wide, edit))

    edited = let(encode("text", "UTF-32"), apply_all)
    return concat(array_join(edited, ""), substr("text", array_max("spans.end") + 1))

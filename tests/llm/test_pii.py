"""Test PII detection against reference regexes, and disclosure scores against their formula.

All addresses, numbers and names in these tests are synthetic.
"""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import concat_ws, expr, when

from barlytics.llm import pii, queries
from barlytics.session import materialize
from tests.llm.corpus import documents, run_sql


def passes_luhn(digits: str) -> bool:
    weighted_digits = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted_digits) % 10 == 0


def extract_digits(value: str) -> str:
    return re.sub("[^0-9]", "", value)


RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda value: 16 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][ ().0-9-]+[0-9]",
        lambda value: 8 <= len(extract_digits(value)) <= 15,
    ),
}
ANY_ENTITY_POLICY = pii.DisclosurePolicy(min_information=0)
FRAGMENTS = [
    *" -.@+_(é🙂\n\ufeff",
    *[
        "  ",
        "a",
        "7",
        "00",
        "256",
        "b.c",
        "x@y.z",
        "1.2.3.4",
        "99999999999",
        "+1 (555) 010-0000",
    ],
    *["4111111111111111", "4111 1111-1111 1111"],
]


def find_identifiers(text: str | None) -> list[tuple[str, int, int]]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in RULES.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]


def replaced(text: str, spans) -> str:
    result, cursor = "", 0
    for span in sorted(spans, key=lambda span: (span.start, -span.end, span.kind)):
        if span.end > cursor:
            result = result + text[cursor : span.start] + span.replacement
            cursor = span.end
    return result + text[cursor:]


def wilson_lower_bound(successes: int, trials: int, z: float) -> float:
    """Grid-search the lowest probability within `z` standard errors of the observed proportion."""
    grid = (step / 10_000 for step in range(10_001))
    return next(
        p for p in grid if successes / trials - p <= z * math.sqrt(p * (1 - p) / trials)
    )


def test_detects_and_masks_identifiers_in_fuzzed_and_edge_case_texts(spark):
    rng = random.Random(0)
    fuzzed_texts = ["".join(rng.choices(FRAGMENTS, k=14)) for _ in range(600)]
    texts = [None, "", "a@b.c_d@e.f", "é 10.0.0.1 " * 3_000, *fuzzed_texts]
    rows = [*enumerate(texts), (None, "at x@y.z"), *[(-1, "1.2.3.4, 1.2.3.5")] * 2]
    long_text = (
        "7" * 300_000
        + " "
        + "a" * 300_000
        + " @ "
        + "1 " * 100_000
        + "x@y"
        + ".z" * 100_000
    )

    actual = pii.sanitise(documents(spark, [*rows, (-2, long_text)])).collect()
    assert len(actual) == len(rows) + 1
    text_by_id = dict(rows)
    for row in actual:
        pii_spans = {
            (span.kind, span.start, span.end)
            for span in row.spans
            if span.kind in RULES
        }
        if row.doc_id == -2:
            assert pii_spans == {("email", long_text.index("x"), len(long_text))}
        else:
            assert pii_spans == set(find_identifiers(text_by_id[row.doc_id]))
            assert row.sanitised == replaced(text_by_id[row.doc_id] or "", row.spans)


CORPUS = [
    "Zorblat of Quuxton: write the note to z9@example.org\n"
    + "and so on " * 9
    + "dear zorblat",
    "the Quuxton clerk Zorblat reads Z9@example.org",
    "the fair in Quuxton",
    "the clerk once wrote to solo@example.org",
    *[
        f"the clerk was idle {'very ' * count}often at example org"
        for count in range(96)
    ],
]


def test_disclosure_is_mutual_information_over_information_content(spark):
    actual = pii.term_disclosures(documents(spark, enumerate(CORPUS))).collect()
    assert {row.entity for row in actual} == {"email:z9@example.org"}
    disclosure = {row.term: row.disclosure for row in actual}
    assert disclosure["zorblat"] == pytest.approx(1)
    assert disclosure["quuxton"] == pytest.approx(
        math.log(2 / 3 / 0.02) / -math.log(0.02)
    )
    assert disclosure["the"] == pytest.approx(0)
    assert "clerk" not in disclosure


def test_redacts_quasi_identifiers_only_in_documents_with_their_entity(
    spark, as_if_large
):
    docs_df = documents(spark, [*enumerate(CORPUS), (100, None)])
    redacted_df = pii.sanitise_texts(docs_df)
    assert redacted_df.columns == docs_df.columns
    assert [row.text for row in sorted(redacted_df.collect())] == [
        " of [NAME]: write the note to [EMAIL]\n" + "and so on " * 9 + "dear ",
        "the [NAME] clerk  reads [EMAIL]",
        CORPUS[2],
        "the clerk once wrote to [EMAIL]",
        *CORPUS[4:],
        None,
    ]


def test_redacts_name_regardless_of_distance_from_identifier(spark):
    body = "and so on " * 40
    messages = [
        f"Zorblat\n{body}\nz9@example.org",
        f"z9@example.org solo@example.org {body}Zorblat",
    ]
    clean_texts = ["and so on at example org"] * 20
    redacted_df = pii.sanitise_texts(
        documents(spark, enumerate(messages + clean_texts))
    )
    assert [row.text for row in sorted(redacted_df.collect())] == [
        f"\n{body}\n[EMAIL]",
        f"[EMAIL] [EMAIL] {body}",
        *clean_texts,
    ]


def test_disclosures_and_spans_match_document_level_formula(spark, as_if_large):
    rng = random.Random(1)
    policy = pii.DisclosurePolicy()
    rows = []
    for i in range(150):
        users = rng.sample(range(40), rng.choice([0, 1, 1, 2]))
        names = [
            f"name{user}" for user in [*users, rng.randrange(200)] if rng.random() < 0.9
        ]
        filler = [f"word{rng.randrange(500)}" for _ in range(12)]
        addresses = [
            f"{prefix}{user}@example.org"
            for user in users
            for prefix in "ab"[user % 2 :]
        ]
        rows.append((i, " ".join(names + filler + addresses)))
    rows += [*rows[:5], (None, rows[5][1])]

    docs_by_entity = defaultdict(set)
    docs_by_term = defaultdict(set)
    for index, (_, text) in enumerate(rows):
        for kind, start, end in find_identifiers(text):
            docs_by_entity[f"{kind}:{text[start:end]}"].add(index)
        for term in re.findall("[a-z0-9]+", text):
            docs_by_term[term].add(index)
    expected, risks = {}, defaultdict(float)
    for entity, entity_docs in docs_by_entity.items():
        prior = len(entity_docs) / len(rows)
        for term, term_docs in docs_by_term.items():
            shared_docs = entity_docs & term_docs
            if len({rows[index][1] for index in shared_docs}) >= policy.min_documents:
                disclosure = math.log(
                    len(shared_docs) / len(term_docs) / prior
                ) / -math.log(prior)
                expected[entity, term] = disclosure
                if (
                    wilson_lower_bound(len(shared_docs), len(term_docs), policy.doubt)
                    < prior * len(rows) ** 0.5
                ):
                    continue
                for doc_id, _ in map(rows.__getitem__, shared_docs):
                    risks[doc_id, term] = max(risks[doc_id, term], disclosure)
    expected_spans = {
        (
            doc_id,
            *word.span(),
            "removed" if risk >= policy.remove_from else "generalised",
        )
        for doc_id, text in rows
        for word in re.finditer(r"\S+", text)
        if (risk := risks[doc_id, word[0]]) >= policy.generalise_from
    }
    assert {span[-1] for span in expected_spans} == set(pii.TERM_KINDS)

    docs_df = documents(spark, rows)
    actual = {
        row[:2]: row.disclosure for row in pii.term_disclosures(docs_df).collect()
    }
    assert actual == pytest.approx(expected)
    assert expected_spans == {
        (row.doc_id, span.start, span.end, span.kind)
        for row in pii.sanitise(docs_df).collect()
        for span in row.spans
        if span.kind in pii.TERM_KINDS
    }


def test_repeated_address_list_avoids_entity_term_cross_join(spark, monkeypatch):
    address_list = " ".join(f"name{i} box{i}@example.org" for i in range(200))
    clean_texts = ["example org"] * 20
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(pii, "materialize", materialize_spy)
    redacted_df = pii.sanitise_texts(
        documents(spark, enumerate([address_list, f"{address_list} ", *clean_texts]))
    )
    masked = " ".join([" [EMAIL]"] * 200)
    assert [row.text for row in sorted(redacted_df.collect())] == [
        masked,
        f"{masked} ",
        *clean_texts,
    ]
    assert max(row_counts) <= 2 * len(address_list.split())


def test_exact_duplicates_do_not_count_as_disclosure_evidence(spark):
    texts = [CORPUS[0]] * 2 + CORPUS[4:]
    first_row, *_ = sorted(pii.sanitise(documents(spark, enumerate(texts))).collect())
    assert first_row.sanitised == CORPUS[0].replace("z9@example.org", "[EMAIL]")


def test_frequent_entity_avoids_document_term_cross_join(spark, monkeypatch):
    tickets = [
        f"case{n // 2} went to desk@example.org{'!' * (n % 2)}" for n in range(300)
    ]
    clean_texts = ["it went to the desk at example org"] * 300
    row_counts = []

    def materialize_spy(df):
        materialized_df = materialize(df)
        row_counts.append(materialized_df.count())
        return materialized_df

    monkeypatch.setattr(pii, "materialize", materialize_spy)
    redacted_df = pii.sanitise_texts(
        documents(spark, enumerate(tickets + clean_texts)), ANY_ENTITY_POLICY
    )
    masked = [" went to [EMAIL]", " went to [EMAIL]!"] * 150
    assert [row.text for row in sorted(redacted_df.collect())] == masked + clean_texts
    assert max(row_counts) <= len(tickets)


def test_frequent_term_can_disclose_multiple_entities(spark, as_if_large):
    contacts = [
        f"{name} a@b.c 10.0.0.1" for name in ["Zorblat", "ZORBLAT", "zorblat"] * 4
    ]
    clean_texts = ["a b c 10 0 1"] * 20
    docs_df = documents(spark, enumerate(contacts + clean_texts))
    actual = pii.sanitise(docs_df, ANY_ENTITY_POLICY).orderBy("doc_id").collect()
    assert [row.sanitised for row in actual] == [" [EMAIL] [IP]"] * 12 + clean_texts
    assert [len(row.spans) for row in actual] == [3] * 12 + [0] * 20


@pytest.mark.parametrize(
    "has_footer", ["lang = 'de'", "doc_id % 2 = 0", "doc_id % 70 = 0"]
)
def test_shared_footer_does_not_cause_over_redaction(spark, sample_dir, has_footer):
    docs_df = queries.read_table(spark, sample_dir, "documents")
    footer = when(expr(has_footer), "Contact: info@example.org")
    docs_df = docs_df.withColumn("text", concat_ws("\n", "text", footer))
    pages = pii.sanitise(docs_df).join(docs_df.filter(has_footer), "doc_id").collect()
    num_redacted_terms = sum(
        span.kind in pii.TERM_KINDS for page in pages for span in page.spans
    )
    assert num_redacted_terms <= 0.01 * sum(len(page.text.split()) for page in pages)
    assert all(page.sanitised.endswith("[EMAIL]") for page in pages)


def test_empty_input_returns_no_rows(spark):
    assert pii.sanitise(documents(spark, [])).collect() == []


def test_query_returns_identifier_counts_spans_and_digest(spark, sample_dir):
    table = run_sql("SELECT doc_id, text FROM documents", sample_dir).to_pydict()
    rows_by_id = {
        row.doc_id: row for row in queries.personal_data(spark, sample_dir).collect()
    }
    assert sorted(rows_by_id) == sorted(table["doc_id"])
    for doc_id, text in zip(*table.values()):
        row, spans = rows_by_id[doc_id], find_identifiers(text)
        serialized_spans = ",".join(
            f"{kind}:{start}:{end}" for kind, start, end in spans
        )
        assert row[1:5] == tuple(
            sum(span[0] == kind for span in spans) for kind in RULES
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.spans.startswith(serialized_spans) and bool(row.spans) == bool(spans)

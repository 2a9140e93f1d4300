"""Test template-based line deduplication against a Python reference, using synthetic boilerplate."""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict

from barlytics.llm import queries
from barlytics.llm.line_dedup import (
    TemplateSettings,
    drop_recurring_lines,
    recurring_templates,
)
from tests.llm.corpus import Rows, count_row_values, documents, generate_text, run_sql

NAMES = ["ada", "bo", "cy", "di", "ed", "flo"]


def expected(rows: Rows, settings: TemplateSettings) -> Counter:
    def normalize_line(line: str) -> tuple[str, ...]:
        tokens = tuple(re.findall(r"[^ \t-\r]+", line))
        return choose_pattern(
            tuple(re.sub("[!-~]+", mask_if_has_digit, token) for token in tokens),
            tokens,
        )

    def mask_if_has_digit(match: re.Match) -> str:
        return "<*>" if re.search("[0-9]", match[0]) else match[0]

    def choose_pattern(
        masked: tuple[str, ...], literal: tuple[str, ...]
    ) -> tuple[str, ...]:
        return masked if any(map(str.isalpha, "".join(masked))) else literal

    def get_token_keys(tokens: tuple[str, ...]) -> list[tuple]:
        return [
            (len(tokens), tokens[: settings.depth], *entry)
            for entry in enumerate(tokens)
        ]

    docs_by_pattern = defaultdict(set)
    support = Counter()
    for doc_id, text in rows:
        for tokens in filter(None, map(normalize_line, (text or "").split("\n"))):
            docs_by_pattern[tokens].add((doc_id, text))
    for tokens, docs in docs_by_pattern.items():
        support.update(dict.fromkeys(get_token_keys(tokens), len(docs)))

    patterns_by_template = defaultdict(list)
    for tokens in docs_by_pattern:
        counts = [support[key] for key in get_token_keys(tokens)]
        num_fixed = settings.depth + math.ceil(
            (len(tokens) - settings.depth) * settings.similarity
        )
        min_support = sorted(counts, reverse=True)[:num_fixed][-1]
        template = tuple(
            token if n >= min_support else "<*>" for token, n in zip(tokens, counts)
        )
        patterns_by_template[choose_pattern(template, tokens)].append(tokens)
    recurring = {
        tokens
        for patterns in patterns_by_template.values()
        if len(set().union(*map(docs_by_pattern.get, patterns)))
        >= settings.min_documents
        for tokens in patterns
    }
    return Counter(
        (
            doc_id,
            "\n".join(line for line in lines if normalize_line(line) not in recurring),
            len(lines),
        )
        for doc_id, text in rows
        for lines in [(text or "").split("\n")]
    )


def page(number: int) -> str:
    name = NAMES[number % len(NAMES)] + "x" * number
    return "\n".join(
        [
            f"Page {number} of 40\r",
            generate_text(20, number),
            "",
            f"  This post was\twritten by  {name} for the blog",
            *(
                [f"This post was moved to {name} without any notice"]
                if number % 4 == 0
                else []
            ),
        ]
    )


def test_variable_fields_become_wildcards_within_leaf_node(spark):
    docs_df = documents(spark, ((number, page(number)) for number in range(40)))
    assert dict(recurring_templates(docs_df).collect()) == {
        "Page <*> of <*>": 40,
        "This post was written by <*> for the blog": 40,
        "This post was moved to <*> without any notice": 10,
    }


def test_drops_only_lines_repeated_across_documents(spark, as_if_large):
    rows = [
        *((number, page(number)) for number in range(12)),
        *[
            (20, None),
            (21, ""),
            (22, "\n\n"),
            (23, "said again\n" * 30),
            (24, "Page 1 of 2"),
        ],
        (25, "This post was something that nobody else ever wrote"),
        (26, "kept here\nPage 1 of 2\n" * 5_000 + generate_text(100_000, 1)),
        *[(27, "one document delivered often")] * 8,
        *[(None, page(50)), (None, page(51)), (0, "id used twice")],
    ]
    actual = count_row_values(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "text", "n_lines"
    )
    assert actual == expected(rows, TemplateSettings())
    assert actual[1, generate_text(20, 1) + "\n", 4] == actual[24, "", 1] == 1
    assert actual[27, "one document delivered often", 1] == 8
    assert actual[25, dict(rows)[25], 1] == 1


def test_preserves_distinct_cjk_paragraphs_urls_and_numeric_rows(spark):
    events = ["河水上涨", "新桥通车", "学校开学", "果园丰收", "港口扩建", "古塔修复"]
    unique_texts = [
        f"{2000 + n}年{event}。\nhttps://example.org/item/{n}\n1 2 3 4 5 {n}\n{n}.5 | {n}7"
        for n, event in enumerate(events)
    ]
    boilerplate = "Page {0} of 2\n第{0}页，共2页\nhttps://example.org/v2/home\n* * *"
    rows = [
        (n, f"{text}\n{boilerplate.format(n)}") for n, text in enumerate(unique_texts)
    ]
    actual = count_row_values(
        drop_recurring_lines(documents(spark, rows)), "doc_id", "text", "n_lines"
    )
    assert actual == expected(rows, TemplateSettings())
    assert actual == Counter((n, text, 8) for n, text in enumerate(unique_texts))


def test_empty_input_returns_no_rows(spark):
    assert drop_recurring_lines(documents(spark, [])).collect() == []


def test_query_matches_python_reference(spark, sample_dir):
    table = run_sql("SELECT doc_id, text FROM documents", sample_dir)
    rows = list(zip(*table.to_pydict().values()))
    result_df = queries.texts_without_boilerplate(spark, sample_dir)
    assert count_row_values(result_df, "doc_id", "text", "n_lines") == expected(
        rows, TemplateSettings()
    )

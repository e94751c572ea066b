from __future__ import annotations

import random
from collections import Counter

from airstrata.llm import queries
from airstrata.llm.corpus import read_table
from airstrata.llm.quality_rules import Rule, apply_rules
from airstrata.sql_statements import load_statement
from tests.comparison import assert_same_table
from tests.llm.samples import (
    EDGE_CASE_DOCUMENTS,
    generate_prose,
    run_corpus_sql,
    make_text_df,
    split_words,
)


def reference_counts(text):
    words = split_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    repeated_positions = {
        i + j
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for j in range(3)
    }
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(char in "#*$%&|<>" for char in text or ""),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(repeated_positions),
    }


def test_counts_match_python_reference(spark):
    rng = random.Random(0)
    fragments = [
        "a",
        "b",
        "ab",
        "A",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        "\n",
        "\r\n",
        "\t",
        "\u00a0",
        "\x1c",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(120))) for _ in range(400)]
    texts += ["a a a", "a a a a", "a b c a b c", "a b c x a b", "x\nx\r\nx\n \n \n"]
    for row in apply_rules(make_text_df(spark, texts)).collect():
        assert reference_counts(row.text).items() <= row.counts.asDict().items(), repr(
            row.text
        )


def test_each_rule_rejects_violating_text(spark):
    # Build synthetic low-quality samples by corrupting one clean text in different ways.
    clean_text = generate_prose(0, 200)
    lines = [
        " ".join(clean_text.split()[start : start + 10]) for start in range(0, 200, 10)
    ]
    failing_texts = {
        "n_words": generate_prose(0, 49),
        "mean_word_length": " ".join(word * 9 for word in clean_text.split()),
        "symbols_per_word": clean_text.replace(" the ", " the ### "),
        "letter_ratio": " ".join(
            f"{word} {i**4}" for i, word in enumerate(clean_text.split())
        ),
        "capital_ratio": clean_text.upper(),
        "stop_word_ratio": " ".join(f"{word}x" for word in clean_text.split()),
        "repeat_word_ratio": f"{clean_text} {clean_text}",
        "dup_line_ratio": clean_text + "\nmenu" * 5,
        "bullet_line_ratio": "\n".join(f" • {line}" for line in lines),
        "ellipsis_line_ratio": "\n".join(f"{line}... \r" for line in lines),
    }
    result = apply_rules(
        make_text_df(
            spark, [*failing_texts.values(), clean_text, generate_prose(0, 50)]
        )
    )
    *rejected_rows, clean_row, min_length_row = result.orderBy("doc_id").collect()
    assert clean_row.kept and min_length_row.kept and min_length_row.failed_rules == []
    for metric, row in zip(failing_texts, rejected_rows):
        assert metric in row.failed_rules and not row.kept


def test_rules_are_configurable(spark):
    documents = make_text_df(spark, ["un deux", "un deux trois"])
    result = apply_rules(
        documents, [Rule("stop_word_ratio", minimum=0.5)], stop_words=["un"]
    )
    assert {row.doc_id: row.kept for row in result.collect()} == {0: True, 1: False}
    assert apply_rules(documents, []).filter("kept").count() == 2


def test_handles_edge_cases_and_conflicting_columns(odd_documents, no_documents):
    rows = apply_rules(odd_documents).collect()
    assert len(rows) == len(EDGE_CASE_DOCUMENTS)
    for row in rows:
        assert reference_counts(row.text).items() <= row.counts.asDict().items()
        assert row.kept == (len(split_words(row.text)) >= 50) and row.measured == "mine"
    assert apply_rules(no_documents).collect() == []


def test_filtered_plan_computes_counts_once_without_python_udfs_or_shuffle(
    spark, corpus_folder
):
    filtered_df = queries.rule_verdicts(spark, corpus_folder).filter("kept")
    plan = filtered_df._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("regexp_extract_all") == 1


def test_counts_match_sql_and_verdicts_match_labels(spark, corpus_folder):
    verdicts = queries.rule_verdicts(spark, corpus_folder)
    expected = run_corpus_sql(load_statement("rule_counts"), corpus_folder)
    assert_same_table(verdicts.select(expected.column_names).toArrow(), expected)
    labelled_df = verdicts.join(read_table(spark, corpus_folder, "labels"), "doc_id")
    rows = labelled_df.filter("n_words >= 50").collect()
    assert sum(row.kept == row.quality for row in rows) >= 0.98 * len(rows)

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_df,
    keeps_clashes,
    generate_prose,
    with_conflicting_columns,
    split_text_words,
)
from tests.support import assert_same_rows, collect_rows, read_parquet_rows
from wickline.llm import jobs
from wickline.llm.binomial import clopper_pearson_upper_bound
from wickline.llm.quality import (
    RiskControl,
    calibrate_cutoffs,
    apply_quality_rules,
    filter_by_quality,
)
from wickline.llm.text_counts import with_text_counts
from wickline.sources.tables import read_table

DOCUMENTS = "doc_id BIGINT, text STRING, lang STRING"
LABELS = "doc_id BIGINT, quality INT"


def reference_counts(doc_id, text):
    words = split_text_words(text)
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    lines = [line for line in (text or "").split("\n") if split_text_words(line)]
    return {
        "doc_id": doc_id,
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                n + k
                for n, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for k in range(3)
            }
        ),
    }


def test_text_counts_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a",
        "a a a a",
        "x\n \nx\n \nx \nx",
        "a b\nc",
        generate_prose(random.Random(0), 300_000, 150),
        None,
    ]
    expected = [reference_counts(*row) for row in enumerate(texts)]
    assert_same_rows(
        with_text_counts(with_conflicting_columns(documents(spark, texts))).select(
            *expected[0]
        ),
        expected,
    )


@pytest.mark.parametrize("events, trials", [(0, 59), (3, 100), (40, 200), (9, 10)])
def test_binomial_tail_at_upper_bound_equals_alpha(events, trials):
    rate = clopper_pearson_upper_bound(events, trials, 0.05)
    tail = sum(
        math.comb(trials, n) * rate**n * (1 - rate) ** (trials - n)
        for n in range(events + 1)
    )
    assert (
        tail == pytest.approx(0.05)
        and clopper_pearson_upper_bound(trials, trials, 0.05)
        == clopper_pearson_upper_bound(0, 0, 0.05)
        == 1
    )


def test_quality_job_matches_reference_counts_and_labels(spark, large_tables):
    rows_by_id = {
        row["doc_id"]: row
        for row in collect_rows(jobs.quality_verdicts(spark, large_tables))
    }
    for document in read_parquet_rows(large_tables, "documents")[::5]:
        expected, row = (
            reference_counts(document["doc_id"], document["text"]),
            rows_by_id[document["doc_id"]],
        )
        assert expected.items() <= row.items()
        assert row["base_failed"] == (
            row["n_words"] < 50 or 2 * row["n_repeat_words"] > row["n_words"]
        )
    assert not any(row["kept"] and row["base_failed"] for row in rows_by_id.values())
    kept_by_label = {0: [], 1: []}
    for label in read_parquet_rows(large_tables, "labels"):
        if not rows_by_id[label["doc_id"]]["base_failed"]:
            kept_by_label[label["quality"]].append(rows_by_id[label["doc_id"]]["kept"])
    assert np.mean(kept_by_label[1]) > 0.99 and np.mean(kept_by_label[0]) < 0.02


def test_calibration_selects_strictest_cutoff_within_holdout_risk_bound_per_stratum(
    spark,
):
    rng, rows, labels = random.Random(0), [], []
    for lang, count, max_symbols in (
        ("plain", 2_400, 5),
        ("code", 1_200, 60),
        (None, 1_200, 5),
        ("rare", 40, 5),
    ):
        for index in range(count):
            is_high_quality = lang == "code" or index % 4 < 2
            n_symbols = (
                rng.randint(0, max_symbols) if is_high_quality else rng.randint(20, 90)
            )
            rows.append(
                (len(rows), f"{generate_prose(rng, 60)}{'#' * n_symbols}", lang)
            )
            labels.append((len(labels), int(is_high_quality)))
    counts_df = with_text_counts(create_df(spark, rows, DOCUMENTS))
    calibration_df = calibrate_cutoffs(
        counts_df, create_df(spark, labels[::2], LABELS), RiskControl(loss_ratio=1.0)
    )
    strata = {row.stratum: row for row in calibration_df.collect()}
    assert strata["code"].cutoffs["symbols"] > 2 * strata["plain"].cutoffs["symbols"]
    assert strata[None].cutoffs and strata["rare"].cutoffs == {}
    code_stratum = strata["code"]
    assert (
        0.05
        >= code_stratum.risk_bound
        == pytest.approx(
            clopper_pearson_upper_bound(
                code_stratum.n_rejected, code_stratum.n_holdout, 0.05 / len(strata)
            )
        )
    )

    eval_df = (
        apply_quality_rules(counts_df, calibration_df)
        .filter("doc_id % 2 = 1")
        .join(create_df(spark, labels, LABELS), "doc_id")
    )
    pass_rates_df = (
        eval_df.selectExpr("lang", "quality", "int(kept) AS kept")
        .groupBy("lang", "quality")
        .avg("kept")
    )
    pass_rates = {
        (lang, quality): rate for lang, quality, rate in pass_rates_df.collect()
    }
    assert all(rate >= 0.95 for (_, quality), rate in pass_rates.items() if quality)
    assert (
        max(pass_rates["plain", 0], pass_rates[None, 0]) < 0.05
        and pass_rates["rare", 0] == 1
    )


def test_falls_back_to_base_rules_for_edge_case_rows_and_labels(spark):
    text = generate_prose(random.Random(0), 50)
    rows = [
        (1, text, None),
        (1, text, None),
        (None, text, "en"),
        *((2, edge_case, "en") for edge_case in EDGE_CASE_TEXTS),
    ]
    df = with_conflicting_columns(create_df(spark, rows, DOCUMENTS))
    for labels in ([], [(1, 0), (1, 1), (1, None), (None, 1), (99, 1)]):
        filtered_df = filter_by_quality(df, create_df(spark, labels, LABELS))
        assert filtered_df.columns == df.columns
        assert [
            row["text"] for row in collect_rows(filtered_df) if keeps_clashes(row)
        ] == [text] * 3
    assert (
        filter_by_quality(
            create_df(spark, [], DOCUMENTS), create_df(spark, [], LABELS)
        ).collect()
        == []
    )


@pytest.mark.parametrize("lookup_rows", [1, 500_000])
def test_filter_matches_quality_job_regardless_of_lookup_threshold(
    spark, tables, monkeypatch, lookup_rows
):
    monkeypatch.setattr("wickline.llm.quality.LOOKUP_ROWS", lookup_rows)
    filtered_df = filter_by_quality(
        *(read_table(spark, tables, name) for name in ("documents", "labels"))
    )
    verdicts = jobs.quality_verdicts(spark, tables).collect()
    assert any(not row.kept and not row.base_failed for row in verdicts)
    assert sorted(row.doc_id for row in filtered_df.collect()) == sorted(
        row.doc_id for row in verdicts if row.kept
    )

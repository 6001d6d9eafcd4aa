"""Quality rules with cutoffs calibrated to bound the false rejection rate on good documents.

Implements "Learn then Test" (Angelopoulos et al., 2021). A tuning split of the labelled documents gives an initial
cutoff per rule. Relaxing all cutoffs step by step produces a sequence of candidate filters. These are tested per
stratum on the good documents of the holdout split, from loosest to strictest, with an exact binomial bound.
Fixed-sequence testing corrects for multiple comparisons across steps, and a Bonferroni correction across strata.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from wickline.llm.binomial import clopper_pearson_upper_bound
from wickline.llm.blocks import apply_blockwise
from wickline.llm.rows import pack_rows, unpack_rows
from wickline.llm.text_counts import COUNT_COLUMNS, with_text_counts
from wickline.runtime import (
    LOOKUP_ROWS,
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
)

BASE_FAILURE_CONDITION = "n_words < 50 OR 100 * n_repeat_words > 50 * n_words"

# The calibrated rules, as numerator and denominator. A document fails a rule if the ratio is above the cutoff.
RULES = {
    "symbols": ("n_symbols", "n_words"),
    "punctuation": ("n_punctuation", "word_chars"),
    "capitals": ("n_capitals", "word_chars"),
    "digits": ("n_digits", "word_chars"),
    "duplicate_lines": ("n_dup_lines", "n_lines"),
    "repeated_words": ("n_repeat_words", "n_words"),
    "long_words": ("word_chars", "n_words"),
    "short_words": ("n_words", "word_chars"),
}

# The cutoff search grid: powers of this factor, with exponents between these bounds.
_FACTOR, _LOWEST, _HIGHEST = 2**0.125, -128, 128
_NUM_CUTOFF_STEPS = 48
_MIN_GAIN = 3
_CALIBRATION_RESULT_TYPE = pa.struct(
    {
        "n_holdout": pa.int64(),
        "n_rejected": pa.int64(),
        "risk_bound": pa.float64(),
        "cutoffs": pa.map_(pa.string(), pa.float64()),
    }
)


@dataclass(frozen=True)
class RiskControl:
    """Settings for the false rejection guarantee.

    With probability ``confidence``, the rules reject at most ``max_false_rejection`` of good documents in all strata.
    This covers the distinct texts that pass the base rules, provided the labelled texts are a random sample of them.
    A fraction ``tuning_share`` of the labelled texts is used to propose cutoffs, where rejecting one good document
    costs as much as keeping ``loss_ratio`` bad ones.
    """

    max_false_rejection: float = 0.05
    confidence: float = 0.95
    tuning_share: float = 0.3
    loss_ratio: float = 10.0


def _rule_ratio(rule: str) -> Column:
    return F.zeroifnull(F.try_divide(*RULES[rule]))


def _count_exceeded_cutoffs(rule: str, cutoffs: list[float]) -> Column:
    return F.size(F.filter(F.lit(cutoffs), lambda cutoff: _rule_ratio(rule) > cutoff))


def _stratum_key(column: str) -> Column:
    return F.struct(F.col(column).alias("name"))


def _propose_cutoffs(tuning_df: DataFrame, loss_ratio: float) -> dict[str, list[float]]:
    """Return an ascending cutoff grid per rule with enough gain, starting at the midpoint of its best cutoffs."""
    ratios = F.explode(
        F.create_map(
            *(part for rule in RULES for part in (F.lit(rule), _rule_ratio(rule)))
        )
    )
    exponent = F.least(
        F.greatest(F.ceil(F.log(_FACTOR, "ratio")), F.lit(_LOWEST)), F.lit(_HIGHEST)
    )
    histogram = (
        tuning_df.select("good", ratios.alias("rule", "ratio"))
        .groupBy("rule", exponent.alias("exponent"))
        .agg(F.sum(F.when(F.col("good"), -loss_ratio).otherwise(1.0)))
    )
    gains = {rule: np.zeros(_HIGHEST - _LOWEST) for rule in RULES}
    for rule, exponent, gain in histogram.collect():
        gains[rule][: exponent - _LOWEST] += gain
    cutoff_grids = {}
    for rule, gain in gains.items():
        if gain.max() >= _MIN_GAIN:
            best_exponents = _LOWEST + np.flatnonzero(gain == gain.max())
            midpoint = (
                _FACTOR ** best_exponents[0] + _FACTOR ** best_exponents[-1]
            ) / 2
            cutoff_grids[rule] = (
                midpoint * _FACTOR ** np.arange(_NUM_CUTOFF_STEPS)
            ).tolist()
    return cutoff_grids


def _certify_cutoffs(
    histograms: pa.Array, ladders: dict[str, list[float]], limit: float, error: float
) -> pa.Array:
    """Tighten each stratum's cutoffs, stopping before the false rejection bound first exceeds ``limit``."""
    results = []
    for histogram in histograms.to_pylist():
        n_holdout = sum(entry["count"] for entry in histogram)
        result = {
            "n_holdout": n_holdout,
            "n_rejected": 0,
            "risk_bound": 0.0,
            "cutoffs": [],
        }
        for step in reversed(range(_NUM_CUTOFF_STEPS)):
            n_rejected = sum(
                entry["count"] for entry in histogram if entry["steps_failed"] > step
            )
            bound = clopper_pearson_upper_bound(n_rejected, n_holdout, error)
            if bound > limit:
                break
            cutoffs = [(rule, grid[step]) for rule, grid in ladders.items()]
            result |= {
                "n_rejected": n_rejected,
                "risk_bound": bound,
                "cutoffs": cutoffs,
            }
        results.append(result)
    return pa.array(results, _CALIBRATION_RESULT_TYPE)


def calibrate_cutoffs(
    counts_df: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    label_column: str = "quality",
) -> DataFrame:
    """Return per ``stratum`` the ``cutoffs``, the holdout's ``n_holdout`` and ``n_rejected``, and the ``risk_bound``.

    ``counts_df`` comes from :func:`with_text_counts`. Labels are 1 for good and 0 for bad, and all are used. Null
    labels and ids are skipped. Duplicate texts count once, as good if any copy is labelled good. Null is treated as a
    regular stratum. A stratum with too few good labels for the guarantee gets no cutoffs.
    """
    labels_by_id = labels.where(F.col(label_column).isin(0, 1)).groupBy(
        F.col(id_column).alias("id")
    )
    labelled = materialize(
        counts_df.select(
            F.col(id_column).alias("id"),
            _stratum_key(stratum_column).alias("stratum"),
            "text_hash",
            *COUNT_COLUMNS,
        )
        .where(f"NOT ({BASE_FAILURE_CONDITION})")
        .join(labels_by_id.agg(F.max(F.col(label_column) == 1).alias("good")), "id")
        .groupBy("stratum", "text_hash", *COUNT_COLUMNS)
        .agg(F.max("good").alias("good"))
    )
    is_tuning = F.pmod("text_hash", F.lit(1_000)) < 1_000 * control.tuning_share
    cutoff_grids = _propose_cutoffs(labelled.where(is_tuning), control.loss_ratio)

    exceeded_counts = [
        _count_exceeded_cutoffs(rule, grid) for rule, grid in cutoff_grids.items()
    ]
    histograms, metrics = materialize_with_metrics(
        labelled.where(~is_tuning & F.col("good"))
        .groupBy(
            "stratum",
            F.array_max(F.array(F.lit(0), *exceeded_counts)).alias("steps_failed"),
        )
        .count()
        .groupBy("stratum")
        .agg(F.collect_list(F.struct("steps_failed", "count")).alias("histogram")),
        strata="greatest(count(*), 1)",
    )
    alpha = (1 - control.confidence) / metrics["strata"]
    certify = partial(
        _certify_cutoffs,
        ladders=cutoff_grids,
        limit=control.max_false_rejection,
        error=alpha,
    )
    calibration = histograms.withColumn(
        "result",
        apply_blockwise(
            certify, from_arrow_type(_CALIBRATION_RESULT_TYPE), "histogram"
        ),
    )
    return calibration.select(F.col("stratum.name").alias("stratum"), "result.*")


def apply_quality_rules(
    counts_df: DataFrame, calibration: DataFrame, stratum_column: str = "lang"
) -> DataFrame:
    """Add ``base_failed``, the calibrated ``failed_rules``, and ``kept``, which is true if no rule failed.

    Null and empty texts fail the base rules. A ratio equal to its cutoff passes, and in a stratum without cutoffs only
    the base rules apply. Duplicate rows are each evaluated. Output columns overwrite input columns of the same name.
    Empty input gives empty output.
    """
    cutoffs, _ = materialize_lookup_table(
        calibration.select(_stratum_key("stratum").alias("stratum"), "cutoffs")
    )
    ratios = F.struct(*(_rule_ratio(rule).alias(rule) for rule in RULES))
    packed = pack_rows(
        counts_df,
        stratum=_stratum_key(stratum_column),
        ratios=ratios,
        base_failed=F.expr(BASE_FAILURE_CONDITION),
    )
    failures = [
        F.when(F.col("ratios")[rule] > F.try_element_at("cutoffs", F.lit(rule)), rule)
        for rule in RULES
    ]
    evaluated = packed.join(cutoffs, "stratum", "left").withColumn(
        "failed_rules", F.array_compact(F.array(*failures))
    )
    return unpack_rows(
        evaluated,
        "base_failed",
        "failed_rules",
        kept=F.expr("NOT base_failed AND size(failed_rules) = 0"),
    )


def _prefilter_labelled_rows(df: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the labelled rows, or all rows if there are too many labels to broadcast. Text is never shuffled."""
    labelled_ids, metrics = materialize_lookup_table(labels.select("id").distinct())
    return (
        df.join(labelled_ids, "id", "left_semi")
        if metrics["rows"] <= LOOKUP_ROWS
        else df
    )


def filter_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    control: RiskControl = RiskControl(),
    stratum_column: str = "lang",
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Run :func:`calibrate_cutoffs` and return the rows that pass :func:`apply_quality_rules`, unchanged.

    Texts are read twice and never shuffled.
    """
    packed = pack_rows(
        documents,
        id=F.col(id_column),
        stratum=F.col(stratum_column),
        text=F.col(text_column),
    )
    labels = labels.select(F.col(id_column).alias("id"), "quality")
    calibration = calibrate_cutoffs(
        with_text_counts(_prefilter_labelled_rows(packed, labels)),
        labels,
        control,
        "stratum",
        "id",
    )
    return unpack_rows(
        apply_quality_rules(
            with_text_counts(packed).drop("text"), calibration, "stratum"
        ).where("kept")
    )

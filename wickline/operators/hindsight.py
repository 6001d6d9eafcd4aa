"""Point-in-time features: reproduce what a live scorer computed in each batch, for all batches at once.

While a symbol's candles arrive in order, later candles do not affect the lookback of earlier ones, so a single pass of
the regular feature windows covers them all. Only a batch with a late or revised candle starts a new *streak* of
batches, which needs its own copy of the history.

The replicated rows far outnumber the candles, so they are generated after the shuffle. A symbol's batches are
partitioned into *epochs* of bounded size, and each epoch receives one initial history: the latest candles among all
earlier versions, computed as a prefix aggregate.
"""

from pyspark.sql import DataFrame

from wickline.functions.columns import alias_expressions, to_named_columns, window_spec
from wickline.operators.candles import HISTORY_DEPTH, get_history_tail
from wickline.operators.features import (
    LOOKBACK_ROWS,
    add_features,
    validate_history_depth,
    with_features,
)
from wickline.operators.ordered import chunks
from wickline.operators.ordered.newest import get_latest_per_key
from wickline.runtime import (
    materialize_lookup_table,
    materialize,
    materialize_with_metrics,
    ensure_parallelism,
)
from wickline.schemas import CANDLE_KEY, DAY

GROUP_EPOCHS = 16
# An epoch's total weight is about CHUNK_ROWS. Weighting late candles higher bounds its streaks and replicated rows.
LATE_WEIGHT = 64
# Average rows sorted per task, including replicas. Epochs are hash-partitioned, so some tasks get a few times this.
TASK_ROWS = 50_000
# Maximum number of versions per symbol and week that are sent to one task before deduplication.
WEEK_ROWS = 20_000

_EPOCH_KEY = ["symbol", "epoch"]
_STREAK_KEY = [*_EPOCH_KEY, "streak"]
_WEEK_KEY = ["symbol", "week"]
_PRECEDING_FRAME = "BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
_VERSION_COLUMNS = (*CANDLE_KEY, "timestamp", "batch_minute", "close", "volume")
_NEWEST_FIRST = window_spec(_EPOCH_KEY, "interval_start DESC")


def compute_point_in_time_features(
    history: DataFrame, messages: DataFrame, depth: int = HISTORY_DEPTH
) -> DataFrame:
    """Compute features for every key in each batch, using only that batch and the history before it.

    ``messages`` are candles with a ``msg_offset`` and the ``batch_minute`` of their batch. History is initialized from
    ``history`` and truncated to ``depth`` candles per symbol after every batch.
    """
    validate_history_depth(depth)
    messages, metrics = materialize_with_metrics(
        messages.select(*_VERSION_COLUMNS, "msg_offset"), first="min(batch_minute)"
    )
    # Assign the initial history to the first batch. It is not scored, and messages take precedence on ties.
    initial_history = history.selectExpr(
        "*", f"{metrics['first'] or 0}L AS batch_minute"
    ).select(*_VERSION_COLUMNS)
    flagged = materialize(
        _mark_streak_starts(
            messages.unionByName(initial_history, allowMissingColumns=True), depth
        )
    )
    weekly_stats, metrics = materialize_lookup_table(
        _count_epochs(flagged),
        most="coalesce(max(last), 0)",
        largest_batch="coalesce(max(largest_batch), 0)",
        copies=f"coalesce(sum(candles + openings * {depth}), 0)",
    )
    arrivals = flagged.join(weekly_stats, _WEEK_KEY).selectExpr(
        "*",
        f"(earlier_weight + weighed) DIV {chunks.CHUNK_ROWS} AS epoch",
        "first_streak + opened AS streak",
    )

    epoch_histories = _build_initial_histories(
        arrivals.select(*_VERSION_COLUMNS, "epoch", "last"), metrics["most"], depth
    )
    if metrics["largest_batch"] > chunks.CHUNK_ROWS:
        # Most rows of an oversized batch never enter history, so they can bypass their epoch's task.
        bypass_condition = "(overflows AND NOT opens)"
        streak_versions = _split_into_streaks(
            arrivals.filter(f"NOT {bypass_condition}"),
            epoch_histories,
            metrics["copies"],
            depth,
        )
        streak_versions = streak_versions.unionByName(
            arrivals.filter(bypass_condition).select(streak_versions.columns)
        )
        features = with_features(
            materialize(_to_streak_series(streak_versions)), keys=_STREAK_KEY
        )
    else:
        streak_versions = _split_into_streaks(
            arrivals, epoch_histories, metrics["copies"], depth
        )
        features = add_features(
            _to_streak_series(streak_versions),
            window_spec(_STREAK_KEY, "interval_start"),
        )
    return features.filter("batch_minute IS NOT NULL")


def _to_streak_series(streak_versions: DataFrame) -> DataFrame:
    """Deduplicate each streak to the latest version of each candle.

    ``batch_minute`` is the batch that sent the key, even if the version it sent was superseded.
    """
    sent_in_expr = "max(batch_minute) FILTER (WHERE sent)"
    latest = get_latest_per_key(
        streak_versions,
        [*_STREAK_KEY, "interval_start"],
        ["timestamp", "batch_minute"],
        sent_in=sent_in_expr,
    )
    return latest.selectExpr(
        "sent_in AS batch_minute", *_STREAK_KEY, "interval_start", "close", "volume"
    )


def _mark_streak_starts(versions: DataFrame, depth: int) -> DataFrame:
    """Deduplicate versions within each batch and flag the candles that start a streak.

    A candle is ``late`` if it does not start after all earlier arrivals, and ``opens`` a streak if it is also the
    first in its batch. ``overflows`` is true if its batch has at least ``depth`` newer candles. Per symbol and week,
    ``opened`` is the running count of streak starts and ``weighed`` is the cumulative ``weight`` of earlier batches.
    """
    versions = versions.selectExpr("*", f"batch_minute DIV {7 * DAY} AS week")
    weekly_stats, metrics = materialize_with_metrics(
        versions.groupBy(*_WEEK_KEY).agg(
            *to_named_columns(reached="max(interval_start)", versions="count(*)")
        ),
        fullest="coalesce(max(versions), 0)",
    )
    if metrics["fullest"] <= WEEK_ROWS:
        # Repartition up front so that the deduplication, join and windows share one shuffle.
        versions = versions.repartition(*_WEEK_KEY)
    latest = get_latest_per_key(
        versions,
        [*_WEEK_KEY, "batch_minute", "interval_start"],
        ["timestamp", "msg_offset"],
        sent="count(msg_offset) > 0",
    )
    watermark_expr = f"max(reached) OVER ({window_spec(['symbol'], 'week')} ROWS {_PRECEDING_FRAME}) AS reached"
    arrival_window = window_spec(_WEEK_KEY, "batch_minute, interval_start")
    batch_window = window_spec(_WEEK_KEY, "batch_minute")
    is_late = f"interval_start <= greatest(reached, max(interval_start) OVER ({arrival_window} ROWS {_PRECEDING_FRAME}))"
    flag_exprs = alias_expressions(
        late=f"coalesce({is_late}, false)",
        leads_batch=f"lag(batch_minute) OVER ({arrival_window}) IS DISTINCT FROM batch_minute",
        overflows=f"lead(batch_minute, {depth}) OVER ({arrival_window}) <=> batch_minute",
    )
    weight_expr = f"IF(late AND NOT overflows, {LATE_WEIGHT}, 1) AS weight"
    count_exprs = alias_expressions(
        opened=f"count_if(opens) OVER ({batch_window})",
        weighed=f"coalesce(sum(weight) OVER ({batch_window} RANGE {_PRECEDING_FRAME}), 0)",
        batch_rows=f"count(*) OVER ({batch_window}) - count(*) OVER ({batch_window} RANGE {_PRECEDING_FRAME})",
    )
    return (
        latest.join(
            weekly_stats.selectExpr(*_WEEK_KEY, watermark_expr).hint("shuffle_hash"),
            _WEEK_KEY,
        )
        .selectExpr(*_VERSION_COLUMNS, "week", "sent", *flag_exprs)
        .selectExpr(
            "* EXCEPT (leads_batch)", "leads_batch AND late AS opens", weight_expr
        )
        .selectExpr("*", *count_exprs)
    )


def _count_epochs(flagged: DataFrame) -> DataFrame:
    """Compute counts, the starting ``first_streak`` and the cumulative ``earlier_weight`` per symbol and week.

    A symbol's epochs are numbered from 0 to at most ``last``.
    """
    weekly_stats = flagged.groupBy(*_WEEK_KEY).agg(
        *to_named_columns(
            candles="count(*)",
            openings="max(opened)",
            week_weight="sum(weight)",
            largest_batch="max(batch_rows)",
        )
    )
    week_window = window_spec(["symbol"], "week")
    return weekly_stats.selectExpr(
        "*",
        f"sum(openings) OVER ({week_window}) - openings AS first_streak",
        f"sum(week_weight) OVER ({week_window}) - week_weight AS earlier_weight",
        f"sum(week_weight) OVER ({week_window} {_UNBOUNDED_FRAME}) DIV {chunks.CHUNK_ROWS} AS last",
    )


def _get_epoch_tails(versions: DataFrame, depth: int) -> DataFrame:
    """Return the latest versions of each epoch's most recent ``depth`` candles, using a single sort."""
    is_superseded = f"lag(interval_start) OVER ({_NEWEST_FIRST}, timestamp DESC, batch_minute DESC) <=> interval_start"
    latest = (
        versions.selectExpr("*", f"{is_superseded} AS superseded")
        .filter("NOT superseded")
        .drop("superseded")
    )
    return get_history_tail(latest, depth, _EPOCH_KEY)


def _build_initial_histories(
    versions: DataFrame, max_epoch: int, depth: int
) -> DataFrame:
    """Build the initial history of each epoch, up to its symbol's ``last`` epoch.

    Epochs are grouped hierarchically. An epoch's history is its group's initial history merged with the tails of the
    earlier epochs in the group. Computing each group's history is the same problem, ``GROUP_EPOCHS`` times smaller.
    """
    # Spark also applies a rank filter before the shuffle, so most of an epoch's rows are never shuffled.
    ranked = versions.filter("epoch < last").selectExpr(
        "*", f"dense_rank() OVER ({_NEWEST_FIRST}) AS age"
    )
    tails_by_level = [
        _get_epoch_tails(ranked.filter(f"age <= {depth}").drop("age"), depth)
    ]
    while GROUP_EPOCHS ** len(tails_by_level) <= max_epoch:
        tails_by_level.append(
            _get_epoch_tails(
                tails_by_level[-1].selectExpr(
                    *_VERSION_COLUMNS, "last", f"epoch DIV {GROUP_EPOCHS} AS epoch"
                ),
                depth,
            )
        )
    histories = None
    for level, tails in reversed(list(enumerate(tails_by_level))):
        earlier_versions = _replicate_to_epochs(
            tails, "epoch + 1", f"epoch DIV {GROUP_EPOCHS}", level
        )
        if histories is not None:
            earlier_versions = earlier_versions.unionByName(
                _replicate_to_epochs(
                    histories, f"epoch * {GROUP_EPOCHS}", "epoch", level
                )
            )
        histories = _get_epoch_tails(earlier_versions, depth)
    return histories


def _replicate_to_epochs(
    versions: DataFrame, first_epoch: str, group: str, level: int
) -> DataFrame:
    """Replicate each version to every epoch at ``level``, from ``first_epoch`` to the end of ``group``."""
    last_epoch = (
        f"least(({group} + 1) * {GROUP_EPOCHS} - 1, last DIV {GROUP_EPOCHS**level})"
    )
    epoch_expr = f"explode(IF({first_epoch} <= {last_epoch}, sequence({first_epoch}, {last_epoch}), NULL)) AS epoch"
    return versions.selectExpr(*_VERSION_COLUMNS, "last", epoch_expr)


def _split_into_streaks(
    arrivals: DataFrame, epoch_histories: DataFrame, estimated_rows: int, depth: int
) -> DataFrame:
    """Return each streak's own versions and its lookback history, using a single shuffle by epoch.

    A version is replicated to later streaks in its epoch until ``depth`` in-order candles are certain to have evicted
    it. The partition count is based on ``estimated_rows`` after replication, which the shuffle size does not reflect.
    """
    versions = arrivals.select(
        *_VERSION_COLUMNS, "epoch", "streak", "sent", "late", "overflows"
    )
    versions = versions.unionByName(
        epoch_histories.drop("last"), allowMissingColumns=True
    )
    num_partitions = estimated_rows // TASK_ROWS
    default_parallelism = versions.sparkSession.sparkContext.defaultParallelism
    partitioned = (
        versions.repartition(num_partitions, *_EPOCH_KEY)
        if num_partitions > default_parallelism
        else ensure_parallelism(versions, *_EPOCH_KEY)
    )

    arrival_window = window_spec(_EPOCH_KEY, "batch_minute, interval_start")
    eviction_streak = f"lead(IF(NOT late, streak, NULL), {depth}) IGNORE NULLS OVER ({arrival_window})"
    streak_bounds = alias_expressions(
        since=f"coalesce(streak, min(streak) OVER ({arrival_window} {_UNBOUNDED_FRAME}))",
        until=f"IF(overflows, streak, coalesce({eviction_streak}, max(streak) OVER ({arrival_window} {_UNBOUNDED_FRAME})))",
    )
    replicated = (
        partitioned.selectExpr("* EXCEPT (streak)", "streak AS origin", *streak_bounds)
        .selectExpr("*", "explode(sequence(since, until)) AS streak")
        .selectExpr(
            *_VERSION_COLUMNS,
            "epoch",
            "streak",
            "sent",
            "overflows",
            "streak <=> origin AS own",
        )
    )
    return _trim_to_lookback(replicated, depth)


def _trim_to_lookback(replicated: DataFrame, depth: int) -> DataFrame:
    """Keep each streak's ``own`` versions, plus any of its latest ``depth`` inherited candles within their lookback.

    A streak that overflows keeps all ``depth``, since some of its own versions may be missing from ``replicated``.
    """
    streak_window = window_spec(_STREAK_KEY, "interval_start, own")
    running_window = f"{streak_window} ROWS UNBOUNDED PRECEDING"
    full_window = f"{streak_window} {_UNBOUNDED_FRAME}"
    inherited_key_count = "count_if(leads_key AND NOT own)"
    count_exprs = alias_expressions(
        place=f"count_if(leads_key) OVER ({running_window})",
        newer=f"{inherited_key_count} OVER ({full_window}) - {inherited_key_count} OVER ({running_window})",
    )
    distance_expr = (
        f"lead(IF(own, place, NULL)) IGNORE NULLS OVER ({streak_window}) - place"
    )
    return (
        replicated.selectExpr(
            "*",
            f"lag(interval_start) OVER ({streak_window}) IS DISTINCT FROM interval_start AS leads_key",
        )
        .selectExpr("*", *count_exprs)
        .filter(f"own OR newer < {depth}")
        .selectExpr(
            "*",
            f"own OR {distance_expr} <= {LOOKBACK_ROWS} OR max(overflows) OVER ({full_window}) AS needed",
        )
        .filter("needed")
        .selectExpr(*_VERSION_COLUMNS, "epoch", "streak", "own AND sent AS sent")
    )

"""Streaming jobs that maintain drift reports and each customer's current risk."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.risk import MEDIUM_RISK_LIMIT, risk_segment
from holdfast.functions.sql import literal
from holdfast.functions.weeks import week_start
from holdfast.operators import drift
from holdfast.operators.predictions import latest_predictions
from holdfast.operators.reshape import to_aliased_columns
from holdfast.runtime import materialize_small_table
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, stream_table, cast_customers
from holdfast.streaming.batches import run_micro_batches

# Predictions are quantized to this many steps before counting. This changes a distance by at most one step, which is
# only 0.004 even when normalized by the minimum allowed standard deviation.
PREDICTION_GRID_STEPS = 250_000


def weekly_drift_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain a per-column drift report comparing each week's new records with the subscribers table.

    Each micro-batch adds its value counts to a stored table, from which drift is recomputed for the affected weeks.
    Returns the stored report once the stream has caught up.
    """
    output = Output(spark, output_dir)
    reference_counts = output.publish(
        "reference_counts",
        drift.value_counts(read_customers(spark, data_dir), drift.WATCHED_COLUMNS),
    )
    counts_table = output.table(
        "weekly_counts", merge=partial(_sum_counts, amounts=["rows"])
    )
    report_table = output.table(
        "report",
        schema="week_start date, column_name string, current_values bigint, distance double, drifted boolean",
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        batch_weeks = drift.weeks_of(batch_df)
        counts_table.add(
            drift.value_counts(batch_df, drift.WATCHED_COLUMNS, "week_start"),
            batch_tag,
            look_back=1,
        )
        is_affected = col("week_start").isin(batch_weeks)
        comparison_df = drift.compare(
            reference_counts, counts_table.read().filter(is_affected), "week_start"
        )
        report_table.replace(
            drift.distance_verdicts(comparison_df, "week_start").unionByName(
                report_table.read().filter(~is_affected)
            )
        )

    records = cast_customers(
        stream_table(spark, data_dir, "weekly_feed", files_per_batch)
    ).selectExpr(
        "record_id",
        f"{week_start('observed_at')} AS week_start",
        *drift.WATCHED_COLUMNS,
    )
    run_micro_batches(
        records.dropDuplicates(["record_id"]), output, process_batch, poll_every
    )
    return report_table.read()


def prediction_drift_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Maintain a drift report comparing each week's logged predictions with the first week's.

    If a late-arriving score changes the reference (first) week, all weeks are recomputed; otherwise only the affected
    weeks are. Returns the stored report once the stream has caught up.
    """
    output = Output(spark, output_dir)
    agg_exprs = {
        "rows": "count(*)",
        "total": "sum(prediction)",
        "squares": "sum(prediction * prediction)",
        "high": f"count_if(prediction > {literal(MEDIUM_RISK_LIMIT)})",
    }
    counts_table = output.table(
        "weekly_counts", merge=partial(_sum_counts, amounts=list(agg_exprs))
    )
    report_table = output.table(
        "report",
        schema="week_start date, n_scores bigint, mean_prediction double, high_risk_scores bigint,"
        " distance double, drifted boolean",
    )

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        batch_weeks = drift.weeks_of(batch_df)
        grid_point = to_aliased_columns(
            number=f"rint(prediction * {PREDICTION_GRID_STEPS}) / {PREDICTION_GRID_STEPS}"
        )
        counts_table.add(
            batch_df.groupBy("week_start", *grid_point).agg(
                *to_aliased_columns(**agg_exprs)
            ),
            batch_tag,
            look_back=1,
        )
        all_weeks = sorted({*batch_weeks, *drift.weeks_of(report_table.read())})
        affected_weeks = (
            all_weeks if all_weeks[0] in batch_weeks else [all_weeks[0], *batch_weeks]
        )
        is_affected = col("week_start").isin(affected_weeks)
        report_table.replace(
            _compute_prediction_drift(
                counts_table.read().filter(is_affected), affected_weeks
            ).unionByName(report_table.read().filter(~is_affected))
        )

    scores = stream_table(spark, data_dir, "score_log", files_per_batch).filter(
        "prediction IS NOT NULL"
    )
    scores_with_week = scores.selectExpr(
        "score_id", f"{week_start('scored_at')} AS week_start", "prediction"
    )
    run_micro_batches(
        scores_with_week.dropDuplicates(["score_id"]), output, process_batch, poll_every
    )
    return report_table.read()


def current_risk_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Upsert each customer's latest logged prediction and risk segment into a table.

    The upsert keeps the latest score regardless of arrival order or duplicates, so the stream can be stateless. Returns
    the stored table once the stream has caught up.
    """
    output = Output(spark, output_dir)
    scores = stream_table(spark, data_dir, "score_log", files_per_batch).selectExpr(
        "customer_id",
        "score_id",
        "scored_at",
        "model_version",
        "prediction",
        f"{risk_segment('prediction')} AS risk_segment",
    )
    risk_table = output.table("current_risk", schema=scores.schema)
    run_micro_batches(
        scores,
        output,
        partial(risk_table.upsert, key="customer_id", newest=latest_predictions),
        poll_every,
    )
    return risk_table.read()


def _sum_counts(counts: DataFrame, amounts: list[str]) -> DataFrame:
    group_cols = [name for name in counts.columns if name not in amounts]
    return counts.groupBy(*group_cols).agg(
        *to_aliased_columns(**{name: f"sum({name})" for name in amounts})
    )


def _compute_prediction_drift(counts: DataFrame, weeks: list) -> DataFrame:
    """Compute drift report rows for the given weeks, using the first as the reference.

    The reference standard deviation is computed from exact rather than quantized predictions.
    """
    moments_df = counts.groupBy("week_start").agg(
        *to_aliased_columns(
            n_scores="sum(rows)",
            mean_prediction="sum(total) / sum(rows)",
            high_risk_scores="sum(high)",
            deviation="sqrt(greatest(sum(squares) / sum(rows) - pow(sum(total) / sum(rows), 2), 0))",
        )
    )
    summary_df = materialize_small_table(moments_df, drift.MAX_WEEKS, "weeks")
    is_reference = col("week_start") == weeks[0]
    reference_stddev = literal(summary_df.filter(is_reference).first().deviation)
    value_counts = counts.selectExpr(
        "week_start",
        "'prediction' AS column_name",
        "number",
        "STRING(NULL) AS level",
        "rows",
    )
    distances_df = drift.compare(
        value_counts.filter(is_reference), value_counts, "week_start"
    ).selectExpr(
        "week_start",
        f"{drift.in_deviations('wasserstein', reference_stddev)} AS distance",
        f"distance >= {literal(drift.DRIFT_DISTANCE)} AS drifted",
    )
    return summary_df.drop("deviation").join(distances_df, "week_start")

"""Greedy budget allocation to the customers whose offers have the highest ROI.

Candidates have ``customer_id``, ``cost_cents`` and ``roi_cents``, and are scanned in descending ROI order. The scan
skips any candidate that exceeds the remaining budget, since a later, cheaper one may still fit. Selected rows get
``pick_no`` and ``spent_cents``.
"""

from collections.abc import Sequence
from functools import partial
from itertools import cycle

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import broadcast, col, desc, expr, inline_outer, lit, udf

from holdfast.functions.draws import uniform
from holdfast.functions.money import cents_to_dollars
from holdfast.functions.sql import literal, safe_divide
from holdfast.operators.ordered import (
    SMALL_TOP_N_THRESHOLD,
    rank_top_n,
    with_running_totals,
)
from holdfast.operators.quantiles import Histograms, to_decimal_fraction
from holdfast.operators.reshape import to_aliased_columns, union_all
from holdfast.runtime import (
    broadcast_if_small,
    in_parallel,
    create_local_dataframe,
    materialize,
    ensure_min_partitions,
)

DEFAULT_BUDGET = 5000.0

# A campaign for n customers considers the top 3 * n candidates.
SHORTLIST_FACTOR = 3

# Campaigns of up to this many customers scan their shortlist sequentially, as an array in a single row.
SHORT_CAMPAIGN = 1_000

# The columns that describe a campaign.
PLAN_COLUMNS = ("budget_cents", "max_customers")

SPENT_EXPR = f"{cents_to_dollars('spent_cents')} AS spent"


def dollars_to_cents(amount: float) -> int:
    """Convert a non-negative dollar amount to whole cents, rounding down."""
    if amount < 0:
        raise ValueError("A budget cannot be negative.")
    return int(to_decimal_fraction(amount) * 100)


def build_campaigns(
    spark: SparkSession, budgets_cents: Sequence[int], max_customers: int
) -> DataFrame:
    """Build the campaigns DataFrame for ``allocate_budgets``, with one row per budget, numbered from 0."""
    rows = (
        (campaign_no, budget, max_customers)
        for campaign_no, budget in enumerate(budgets_cents)
    )
    return create_local_dataframe(
        spark, rows, "campaign_no int, budget_cents bigint, max_customers int"
    )


def allocate_budgets(candidates: DataFrame, plans: DataFrame) -> DataFrame:
    """Return one row per campaign in ``plans`` and selected customer; an empty campaign keeps one null-padded row.

    The candidate rankings are shared by any number of campaigns. A campaign is allocated separately only if its
    shortlist is too large for a single task.
    """
    is_short = f"max_customers <= {SHORT_CAMPAIGN}"
    is_long = f"max_customers > {SMALL_TOP_N_THRESHOLD // SHORTLIST_FACTOR}"
    is_medium = f"NOT ({is_short} OR {is_long})"
    max_size_exprs = (
        f"coalesce(max(IF({condition}, max_customers, NULL)), 0)"
        for condition in (is_short, is_medium)
    )
    max_short_size, max_medium_size = plans.selectExpr(*max_size_exprs).first()
    long_plans = (
        plans.filter(is_long).select(*PLAN_COLUMNS).distinct().toLocalIterator()
    )

    def allocate_long_plan(plan: Row) -> DataFrame:
        plan_literals = {name: lit(plan[name]) for name in PLAN_COLUMNS}
        matching_plans = plans.filter(
            " AND ".join(f"{name} = {plan[name]}" for name in PLAN_COLUMNS)
        )
        selected = allocate(candidates, *plan).withColumns(plan_literals)
        return (
            matching_plans.unionByName(selected, True)
            if selected.isEmpty()
            else selected.join(broadcast_if_small(matching_plans), list(PLAN_COLUMNS))
        )

    long_allocations = in_parallel(plans.sparkSession, allocate_long_plan, long_plans)
    medium_allocations = (
        [_allocate_by_cost(candidates, plans.filter(is_medium), max_medium_size)]
        if max_medium_size
        else []
    )
    return union_all(
        [
            _allocate_short_campaigns(
                candidates, plans.filter(is_short), max_short_size
            ),
            *medium_allocations,
            *long_allocations,
        ]
    )


def _allocate_by_cost(
    candidates: DataFrame, plans: DataFrame, max_campaign_size: int
) -> DataFrame:
    """Allocate medium campaigns by scanning a shared shortlist's costs in a UDF, then joining the selected candidates."""
    shortlist = materialize(
        rank_top_n(
            candidates,
            "place",
            _candidate_order(),
            SHORTLIST_FACTOR * max_campaign_size,
        )
    )
    costs = [
        cost for _, cost in sorted(shortlist.select("place", "cost_cents").collect())
    ]

    @udf(
        "array<struct<place: int, pick_no: bigint, spent_cents: bigint>>",
        useArrow=False,
    )
    def select_candidates(
        budget_cents: int, max_customers: int
    ) -> list[tuple[int, int, int]]:
        selected, spent = [], 0
        for rank, cost in enumerate(costs[: SHORTLIST_FACTOR * max_customers], 1):
            if (
                cost is not None
                and spent + cost <= budget_cents
                and len(selected) < max_customers
            ):
                spent += cost
                selected.append((rank, len(selected) + 1, spent))
        return selected

    allocations = ensure_min_partitions(plans).select(
        "*", inline_outer(select_candidates(*PLAN_COLUMNS))
    )
    return allocations.join(broadcast(shortlist), "place", "left").drop("place")


def _allocate_short_campaigns(
    candidates: DataFrame, plans: DataFrame, max_campaign_size: int
) -> DataFrame:
    """Allocate short campaigns by aggregating over a shared shortlist array within each campaign's row."""
    top_candidates = candidates.orderBy(*_candidate_order()).limit(
        SHORTLIST_FACTOR * max_campaign_size
    )
    shortlist = top_candidates.agg(
        expr(
            "sort_array(collect_list(struct(-roi_cents AS loss, customer_id, struct(*) AS candidate))).candidate"
        )
    )
    pick_schema = (
        f"struct<spent_cents: bigint, candidate: {candidates.schema.simpleString()}>"
    )
    next_spent_expr = (
        "coalesce(try_element_at(picks, -1).spent_cents, 0) + next.cost_cents"
    )
    allocation_expr = f"""aggregate(
        slice(shortlist, 1, {SHORTLIST_FACTOR} * max_customers),
        CAST(array() AS ARRAY<{pick_schema}>),
        (picks, next) -> IF(
            size(picks) < max_customers AND {next_spent_expr} <= budget_cents,
            array_append(picks, struct({next_spent_expr} AS spent_cents, next AS candidate)),
            picks))"""
    allocations = plans.withColumn("shortlist", shortlist.scalar()).selectExpr(
        "* EXCEPT (shortlist)", f"{allocation_expr} AS picks"
    )
    exploded = allocations.selectExpr(
        "* EXCEPT (picks)", "posexplode_outer(picks) AS (place, pick)"
    )
    return exploded.selectExpr(
        "* EXCEPT (place, pick)",
        "pick.candidate.*",
        "place + 1L AS pick_no",
        "pick.spent_cents",
    )


def allocate(candidates: DataFrame, budget_cents: int, max_customers: int) -> DataFrame:
    """Select the customers for a single campaign."""
    if max_customers > SHORT_CAMPAIGN:
        shortlist = rank_top_n(
            candidates, "place", _candidate_order(), SHORTLIST_FACTOR * max_customers
        ).drop("place")
        return allocate_to_all(shortlist, budget_cents).filter(
            f"pick_no <= {max_customers}"
        )
    selected = _allocate_short_campaigns(
        candidates,
        build_campaigns(candidates.sparkSession, [budget_cents], max_customers),
        max_customers,
    )
    return selected.filter("pick_no IS NOT NULL").select(
        *candidates.columns, "pick_no", "spent_cents"
    )


def allocate_to_all(candidates: DataFrame, budget_cents: int) -> DataFrame:
    """Allocate the budget across all candidates, with no customer limit.

    Two strategies alternate over the affordable candidates after the last selection. A running total selects all rows
    up to the next skip, and a sequential shortlist scan handles frequent skips. One pass of each is usually enough.
    """
    all_candidates = materialize(candidates)
    strategies = cycle(
        [_take_within_budget, partial(allocate, max_customers=SHORT_CAMPAIGN)]
    )
    allocations = [
        all_candidates.limit(0).selectExpr("*", "0L AS pick_no", "0L AS spent_cents")
    ]
    n_selected, spent, is_after_last = 0, 0, "true"
    while not (
        remaining := all_candidates.filter(is_after_last).filter(
            f"cost_cents <= {budget_cents - spent}"
        )
    ).isEmpty():
        cumulative_cols = {
            "pick_no": col("pick_no") + n_selected,
            "spent_cents": col("spent_cents") + spent,
        }
        allocations.append(
            materialize(
                next(strategies)(remaining, budget_cents - spent).withColumns(
                    cumulative_cols
                )
            )
        )
        last_selected = allocations[-1].orderBy(desc("pick_no")).first()
        n_selected = last_selected.pick_no
        spent = last_selected.spent_cents
        tie_breaker = f"roi_cents = {last_selected.roi_cents} AND customer_id > {literal(last_selected.customer_id)}"
        is_after_last = f"roi_cents < {last_selected.roi_cents} OR {tie_breaker}"
    return union_all(allocations)


def outcome_aggregates(budget_cents: str) -> list[Column]:
    """Return aggregate expressions for a campaign's reach, cost and ROI."""
    total_cost = "coalesce(sum(cost_cents), 0)"
    total_roi = "coalesce(sum(roi_cents), 0)"
    return to_aliased_columns(
        budget=cents_to_dollars(budget_cents),
        customers_targeted="INT(count(pick_no))",
        total_cost=cents_to_dollars(total_cost),
        total_roi=cents_to_dollars(total_roi),
        budget_utilization=safe_divide(f"100 * {total_cost}", budget_cents),
        roi_per_dollar=safe_divide(total_roi, total_cost),
    )


def compare_budgets(
    candidates: DataFrame, budgets_cents: Sequence[int], max_customers: int
) -> DataFrame:
    """Return the campaign outcome for each budget, numbered from 0 in ``campaign_no``."""
    plans = build_campaigns(candidates.sparkSession, budgets_cents, max_customers)
    projected = candidates.select("customer_id", "cost_cents", "roi_cents")
    shortlist = materialize(
        rank_top_n(
            projected, "place", _candidate_order(), SHORTLIST_FACTOR * max_customers
        ).drop("place")
    )
    return (
        allocate_budgets(shortlist, plans)
        .groupBy("campaign_no")
        .agg(*outcome_aggregates("max(budget_cents)"))
    )


def sample_contacts(customers: DataFrame, count: int, seed: int) -> DataFrame:
    """Return a deterministic uniform sample of customers, without replacement."""
    random_expr = uniform("outreach", seed)
    histograms = Histograms(
        customers.selectExpr("'draws' AS series", f"{random_expr} AS value")
    )
    if not histograms.series or count >= histograms.series["draws"].count:
        return customers
    return customers.filter(
        f"{random_expr} < {literal(histograms.values_at({'draws': [count]})['draws'][count])}"
    )


def _candidate_order() -> list[Column]:
    return [desc("roi_cents"), "customer_id"]


def _take_within_budget(candidates: DataFrame, budget_cents: int) -> DataFrame:
    """Select the top candidates whose running cost fits the budget, using an ROI cutoff to avoid a full sort."""
    cost_by_roi = candidates.groupBy("roi_cents").agg(
        *to_aliased_columns(cost="sum(cost_cents)")
    )
    eligible_rois = with_running_totals(
        cost_by_roi, [desc("roi_cents")], ["cost"]
    ).filter(f"cost_running - cost <= {budget_cents}")
    (roi_cutoff,) = eligible_rois.selectExpr("min(roi_cents)").first()
    eligible_candidates = candidates.filter(f"roi_cents >= {roi_cutoff}").withColumn(
        "heads", lit(1)
    )
    return (
        with_running_totals(
            eligible_candidates, _candidate_order(), ["heads", "cost_cents"]
        )
        .selectExpr(
            *candidates.columns,
            "heads_running AS pick_no",
            "cost_cents_running AS spent_cents",
        )
        .filter(f"spent_cents <= {budget_cents}")
    )

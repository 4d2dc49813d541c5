"""Retention offer selection and budget allocation jobs."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.functions.money import cents, cents_to_dollars
from holdfast.functions.sql import array_of, literal
from holdfast.learning.explaining import explain
from holdfast.operators import budget as budgeting
from holdfast.operators.budget import DEFAULT_BUDGET, SPENT_EXPR
from holdfast.operators.offers import COST_EXPR, LIFETIME_MONTHS, ROI_EXPR, Catalog
from holdfast.operators.predictions import get_top_at_risk, with_latest_prediction
from holdfast.operators.quantiles import to_decimal_fraction
from holdfast.operators.reshape import to_aliased_columns
from holdfast.operators.splits import SEED
from holdfast.runtime import materialize, run_concurrently
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.store import Output
from holdfast.sources.tables import read_customers, read_table

BUDGET_PERCENTAGES = (60, 80, 90, 100, 110, 120, 150)

# Random outreach assumptions: the return per contact as a fraction of the monthly charge, and the cost per contact in
# dollars when the catalog has no fixed-cost offer.
RANDOM_OUTREACH_RETURN_RATE = 0.05
DEFAULT_CONTACT_COST = 15.0


def retention_campaign(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    budget: float = DEFAULT_BUDGET,
    max_customers: int = 20,
    model_dir: str | None = None,
) -> DataFrame:
    """Score all customers, select the best offer for each, and allocate the budget greedily by expected ROI.

    Writes the allocation and its summary.
    """
    model, catalog, customers = _load_campaign_inputs(spark, data_dir, model_dir)
    budget_cents = budgeting.dollars_to_cents(budget)
    scored = model.score(customers).select(
        "customer_id", "tenure", "monthly_charges", "churn_probability"
    )
    allocation = materialize(
        budgeting.allocate(catalog.candidates(scored), budget_cents, max_customers)
    )
    columns = (
        "customer_id",
        "INT(pick_no) AS pick_no",
        "churn_probability",
        "risk_segment",
        "policy_id",
        COST_EXPR,
        ROI_EXPR,
        SPENT_EXPR,
    )
    published = Output(spark, output_dir).publish_all(
        allocation=lambda: allocation.selectExpr(*columns),
        summary=lambda: allocation.agg(
            *budgeting.outcome_aggregates(str(budget_cents))
        ),
    )
    return published["allocation"]


def campaign_call_sheet(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    max_customers: int = 20,
    model_dir: str | None = None,
) -> DataFrame:
    """Build a ranked call list with each targeted customer's offer, account details and top three attributions."""
    model, catalog, customers = _load_campaign_inputs(spark, data_dir, model_dir)
    allocation = budgeting.allocate(
        catalog.candidates(model.score(customers)),
        budgeting.dollars_to_cents(budget),
        max_customers,
    )
    factor_columns = (
        f"get(factors, {index}).{field} AS {prefix}_{index + 1}"
        for index in range(3)
        for field, prefix in (("feature", "factor"), ("attribution", "attribution"))
    )
    offer_columns = (
        "INT(pick_no) AS pick_no",
        "churn_probability",
        "policy_name",
        COST_EXPR,
        ROI_EXPR,
    )
    explained = explain(allocation, model, customers).with_factors()
    return explained.selectExpr(
        "customer_id",
        *offer_columns,
        "contract",
        "tenure",
        "monthly_charges",
        *factor_columns,
    )


def customer_recommendation_records(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return each customer's best offer and its financials under the served model, or the reason for no action."""
    model, catalog, customers = _load_campaign_inputs(spark, data_dir, model_dir)
    return catalog.recommendations(model.score(customers)).selectExpr(
        *(
            "customer_id",
            "tenure",
            "monthly_charges",
            "round(churn_probability, 4) AS churn_probability",
        ),
        *(
            "risk_segment",
            "policy_id",
            "policy_name",
            "cost",
            "roi",
            "benefit",
            f"{cents_to_dollars(cents('ltv'))} AS ltv",
        ),
        *(
            f"round({name}, 4) AS {name}"
            for name in ("retention_without", "retention_with")
        ),
        "reason",
    )


def policy_options(
    spark: SparkSession, data_dir: str, lifetime_months: int = LIFETIME_MONTHS
) -> DataFrame:
    """Compute cost and ROI for each eligible customer-offer pair, using the latest logged churn probability."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir, lifetime_months)
    return catalog.options(customers).select(
        "customer_id",
        "policy_id",
        "risk_segment",
        "ltv",
        "cost",
        "roi",
        "benefit",
        "retention_without",
        "retention_with",
    )


def best_policy_per_customer(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    lifetime_months: int = LIFETIME_MONTHS,
) -> DataFrame:
    """Write a recommendation for each customer: the offer with the highest expected ROI, or no action."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir, lifetime_months)
    columns = (
        "customer_id",
        "churn_probability",
        "risk_segment",
        "policy_id",
        "policy_name",
        COST_EXPR,
        ROI_EXPR,
    )
    return Output(spark, output_dir).publish(
        "recommendations", catalog.best(customers).selectExpr(*columns)
    )


def policy_what_if(
    spark: SparkSession, data_dir: str, lifetime_months: int = LIFETIME_MONTHS
) -> DataFrame:
    """Estimate each offer's cost and ROI if rolled out across a risk segment, and count how often it ranks first."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir, lifetime_months)
    return catalog.what_if(customers)


def full_base_allocation(
    spark: SparkSession, data_dir: str, revenue_share: float = 0.01
) -> DataFrame:
    """Allocate a share of monthly revenue across the whole customer base, with no limit on customers targeted."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir)
    revenue_expr = f"coalesce(sum({cents('monthly_charges')}), 0)"
    (revenue_cents,) = read_customers(spark, data_dir).selectExpr(revenue_expr).first()
    candidates = catalog.candidates(customers).select(
        "customer_id", "policy_id", "cost_cents", "roi_cents"
    )
    allocation = budgeting.allocate_to_all(
        candidates, int(revenue_cents * to_decimal_fraction(revenue_share))
    )
    return allocation.selectExpr(
        "customer_id", "pick_no", "policy_id", COST_EXPR, ROI_EXPR, SPENT_EXPR
    )


def budget_sensitivity(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    max_customers: int = 100,
    percentages: tuple[int, ...] = BUDGET_PERCENTAGES,
) -> DataFrame:
    """Compare campaign reach and ROI across budget levels."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir)
    budgets = [
        budgeting.dollars_to_cents(budget) * percentage // 100
        for percentage in percentages
    ]
    outcomes = budgeting.compare_budgets(
        catalog.candidates(customers), budgets, max_customers
    )
    return outcomes.selectExpr(
        f"{array_of(map(literal, percentages))}[campaign_no] AS budget_pct",
        "* EXCEPT (campaign_no)",
    )


def targeted_vs_random_outreach(
    spark: SparkSession,
    data_dir: str,
    budget: float = DEFAULT_BUDGET,
    max_customers: int = 100,
    seed: int = SEED,
) -> DataFrame:
    """Compare a targeted campaign against random outreach with the same budget and the cheapest fixed-cost offer."""
    catalog, customers = _load_logged_risk_inputs(spark, data_dir)
    contact_cost = to_decimal_fraction(
        min(
            (offer.fixed_cost for offer in catalog.offers if offer.fixed_cost > 0),
            default=DEFAULT_CONTACT_COST,
        )
    )
    num_contacts = to_decimal_fraction(budget) // contact_cost
    sampled = budgeting.sample_contacts(
        read_customers(spark, data_dir).select("customer_id", "monthly_charges"),
        num_contacts,
        seed,
    )
    random_baseline = sampled.selectExpr(
        f"struct(count(*) AS size, {literal(RANDOM_OUTREACH_RETURN_RATE)} * coalesce(sum(monthly_charges), 0) AS roi)"
    )
    targeted = budgeting.compare_budgets(
        catalog.candidates(customers),
        [budgeting.dollars_to_cents(budget)],
        max_customers,
    )
    return targeted.withColumn("at_random", random_baseline.scalar()).select(
        *to_aliased_columns(
            targeted_customers="customers_targeted",
            targeted_cost="total_cost",
            targeted_roi="total_roi",
            random_customers=f"{num_contacts}L",
            random_cost=literal(float(num_contacts * contact_cost)),
            sampled_customers="at_random.size",
            random_roi="at_random.roi",
            improvement_pct="100 * (total_roi - at_random.roi) / greatest(at_random.roi, 1)",
        )
    )


def top_at_risk_customers(
    spark: SparkSession, data_dir: str, count: int = 20
) -> DataFrame:
    """List the customers whose last logged churn probability is highest."""
    scored = with_latest_prediction(
        read_customers(spark, data_dir), read_table(spark, data_dir, "score_log")
    )
    columns = ("churn_probability", "contract", "tenure", "monthly_charges")
    return get_top_at_risk(scored.select("customer_id", *columns), count).select(
        "customer_id", "risk_rank", *columns
    )


def _load_campaign_inputs(
    spark: SparkSession, data_dir: str, model_dir: str | None
) -> list:
    return run_concurrently(
        spark,
        ModelRegistry(spark, data_dir, model_dir).load,
        lambda: Catalog.from_table(read_table(spark, data_dir, "retention_policies")),
        lambda: read_customers(spark, data_dir),
    )


def _load_logged_risk_inputs(
    spark: SparkSession, data_dir: str, lifetime_months: int = LIFETIME_MONTHS
) -> list:
    return run_concurrently(
        spark,
        lambda: Catalog.from_table(
            read_table(spark, data_dir, "retention_policies"), lifetime_months
        ),
        lambda: with_latest_prediction(
            read_customers(spark, data_dir),
            read_table(spark, data_dir, "score_log"),
            keep_unscored=True,
        ),
    )

"""Retention offer pricing.

An offer's ROI is the lifetime value it is expected to save, minus its cost. The catalog is small, so it is inlined
into the query plan and offers are priced row by row, without a join or a shuffle.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row

from holdfast.functions.money import cents, cents_to_dollars
from holdfast.functions.risk import RISK_SEGMENTS, risk_segment
from holdfast.functions.sql import array_of, literal
from holdfast.operators.reshape import to_aliased_columns, with_expensive_column
from holdfast.runtime import collect_at_most, create_local_dataframe
from holdfast.schema import TABLE_SCHEMAS, to_ddl

MAX_OFFERS = 500

# Lifetime value of a retained customer, in months of charges.
LIFETIME_MONTHS = 24

NO_ACTION = "no_action"

COST_EXPR = f"{cents_to_dollars('cost_cents')} AS cost"
ROI_EXPR = f"{cents_to_dollars('roi_cents')} AS roi"


@dataclass(frozen=True)
class _OfferPricing:
    """SQL expressions that price one offer for a customer row. ``field`` maps an offer column name to its SQL."""

    field: Callable[[str], str]
    lifetime_months: int

    @property
    def is_eligible(self) -> str:
        in_tenure_range = f"tenure >= {self.field('min_tenure')} AND tenure <= {self.field('max_tenure')}"
        is_targeted = f"array_contains(CAST({self.field('target_segments')} AS ARRAY<STRING>), risk_segment)"
        return f"(monthly_charges IS NOT NULL AND {in_tenure_range} AND {is_targeted})"

    @property
    def cost(self) -> str:
        discount = f"monthly_charges * {self.field('cost_value')} * {self.field('cost_months')}"
        return f"IF({self.field('cost_type')} = 'percentage_of_charges', {discount}, {self.field('fixed_cost')})"

    @property
    def roi_cents(self) -> str:
        saved_ltv = f"{self.lifetime_months} * monthly_charges * least(churn_probability, {self.field('retention_boost')})"
        return cents(f"{saved_ltv} - {self.cost}")


@dataclass(frozen=True)
class Catalog:
    """The active offers, sorted by ``list_order``.

    Methods expect customer rows with ``churn_probability``, ``tenure`` and ``monthly_charges`` columns.
    """

    offers: tuple[Row, ...]
    lifetime_months: int = LIFETIME_MONTHS

    @classmethod
    def from_table(
        cls, policies: DataFrame, lifetime_months: int = LIFETIME_MONTHS
    ) -> "Catalog":
        """Load the catalog from a table with one row per offer."""
        offers = collect_at_most(policies, MAX_OFFERS, "retention offers")
        return cls(
            tuple(sorted(offers, key=lambda offer: offer.list_order)), lifetime_months
        )

    def options(self, scored: DataFrame) -> DataFrame:
        """Return one row per customer and eligible offer, with its financial metrics."""
        return self._with_economics(self._eligible(_with_risk_segment(scored)))

    def best(self, scored: DataFrame) -> DataFrame:
        """Add each customer's highest-ROI offer, even if the ROI is negative, or ``no_action`` if none is eligible."""
        return self._with_best_offer(scored).drop("offer")

    def recommendations(self, scored: DataFrame) -> DataFrame:
        """Return ``best`` with the offer's financial metrics, or with a ``reason`` if no offer is eligible."""
        reason = "format_string('No offer is eligible for this %s-risk customer.', risk_segment)"
        priced = self._with_economics(self._with_best_offer(scored))
        return priced.selectExpr(
            "* EXCEPT (offer)", f"nvl2(offer, NULL, {reason}) AS reason"
        )

    def candidates(self, scored: DataFrame) -> DataFrame:
        """Return the customers who have an eligible offer, each with their best offer."""
        return self.best(scored).filter(f"policy_id <> '{NO_ACTION}'")

    def what_if(self, scored: DataFrame) -> DataFrame:
        """Aggregate cost and ROI per offer and risk segment, assuming every eligible customer receives the offer.

        Also reports the count and ROI of the customers for whom it is the best offer.
        """
        eligible = self._eligible(self._with_best_place(scored)).selectExpr(
            "policy_id",
            "risk_segment",
            "cost_cents",
            "roi_cents",
            "place = best_place AS is_best",
        )
        offer_segment_pairs = create_local_dataframe(
            scored.sparkSession,
            (
                (offer.policy_id, segment)
                for offer in self.offers
                for segment in RISK_SEGMENTS
            ),
            "policy_id string, risk_segment string",
        )
        return (
            eligible.unionByName(offer_segment_pairs, allowMissingColumns=True)
            .groupBy("policy_id", "risk_segment")
            .agg(
                *to_aliased_columns(
                    eligible_customers="count(cost_cents)",
                    total_cost=cents_to_dollars("coalesce(sum(cost_cents), 0)"),
                    total_roi=cents_to_dollars("coalesce(sum(roi_cents), 0)"),
                    best_customers="count_if(is_best)",
                    best_roi=cents_to_dollars("sum(IF(is_best, roi_cents, 0))"),
                )
            )
        )

    @property
    def _table(self) -> str:
        """The catalog as a SQL array of structs."""
        columns = TABLE_SCHEMAS["retention_policies"]
        rows = (
            f"struct({', '.join(literal(offer[name]) for name in columns)})"
            for offer in self.offers
        )
        return array_of(rows, f"struct<{to_ddl(columns)}>")

    @property
    def _pricing(self) -> _OfferPricing:
        """Pricing expressions for the ``offer`` struct column."""
        return _OfferPricing(lambda name: f"offer.{name}", self.lifetime_months)

    def _eligible(self, segmented: DataFrame) -> DataFrame:
        customer_offers = segmented.selectExpr(
            "*", f"posexplode({self._table}) AS (place, offer)"
        )
        price_cols = to_aliased_columns(
            cost_cents=cents(self._pricing.cost), roi_cents=self._pricing.roi_cents
        )
        return customer_offers.filter(self._pricing.is_eligible).select(
            "*", "offer.policy_id", *price_cols
        )

    def _with_economics(self, customer_offers: DataFrame) -> DataFrame:
        return customer_offers.selectExpr(
            "*",
            f"nvl2(offer, {self.lifetime_months} * monthly_charges, NULL) AS ltv",
            COST_EXPR,
            ROI_EXPR,
            "nvl2(offer, 1 - churn_probability, NULL) AS retention_without",
            "nvl2(offer, least(1, retention_without + offer.retention_boost), NULL) AS retention_with",
            f"{cents_to_dollars(cents(f'ltv * retention_with - {self._pricing.cost}'))} AS benefit",
        )

    def _with_best_offer(self, scored: DataFrame) -> DataFrame:
        indexed = self._with_best_place(scored)
        return indexed.selectExpr(
            "* EXCEPT (best_place)", f"get({self._table}, best_place) AS offer"
        ).selectExpr(
            "*",
            f"coalesce(offer.policy_id, '{NO_ACTION}') AS policy_id",
            "offer.policy_name",
            f"{cents(self._pricing.cost)} AS cost_cents",
            f"coalesce({self._pricing.roi_cents}, 0) AS roi_cents",
        )

    def _with_best_place(self, scored: DataFrame) -> DataFrame:
        def build_roi_expr(offer: Row) -> str:
            pricing = _OfferPricing(
                lambda name: literal(offer[name]), self.lifetime_months
            )
            return f"IF({pricing.is_eligible}, {pricing.roi_cents}, NULL)"

        priced = with_expensive_column(
            _with_risk_segment(scored),
            "rois",
            array_of(map(build_roi_expr, self.offers), "bigint"),
        )
        return priced.selectExpr(
            "* EXCEPT (rois)",
            "INT(array_position(rois, array_max(rois))) - 1 AS best_place",
        )


def _with_risk_segment(scored: DataFrame) -> DataFrame:
    return scored.selectExpr(
        "*", f"{risk_segment('churn_probability')} AS risk_segment"
    )

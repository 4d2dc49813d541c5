"""Parse natural-language questions and route them by topic."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from holdfast.functions.sql import array_of, literal
from holdfast.functions.wording import (
    extract_customer_ids,
    contains_any_phrase,
    extract_numbers,
)
from holdfast.operators.budget import DEFAULT_BUDGET
from holdfast.operators.offers import Catalog
from holdfast.operators.reshape import to_aliased_columns

CUSTOMER_TOPICS = ("profile", "risk", "reasons", "offer")

# Topics about the whole customer base, in priority order: the first match is used.
CUSTOMER_BASE_TOPICS = ("what_if", "budget", "safest", "riskiest")

DEFAULT_CAMPAIGN_SIZE = 10
DEFAULT_LIST_LENGTH = 20

_ROUTE_SCHEMA = "struct<topic: string, subject: string, budget: double, top_n: bigint>"


def parse_questions(
    questions: DataFrame, topic_conditions: Mapping[str, str], catalog: Catalog
) -> DataFrame:
    """Replace ``question`` with its parsed fields. ``topic_conditions`` maps each topic to a SQL condition.

    The fields are ``customer_ids``, the customer-level ``topics``, a single ``base_topic``, the ``offers`` mentioned by
    name or percentage, ``top_n`` (the requested or default customer count) and ``amounts`` (all other numbers).
    """

    def match_topics_sql(topics: Sequence[str]) -> str:
        topic_exprs = (
            f"IF({topic_conditions[topic]}, '{topic}', NULL)"
            for topic in topics
            if topic in topic_conditions
        )
        return f"array_compact({array_of(topic_exprs, 'string')})"

    offer_exprs = []
    for offer in catalog.offers:
        aliases = [
            offer.policy_name,
            *[f"{100 * offer.cost_value:.10g}%"] * (offer.cost_value > 0),
        ]
        offer_exprs.append(
            f"IF({contains_any_phrase('question', aliases)}, {literal(offer.policy_id)}, NULL)"
        )
    parsed_columns = to_aliased_columns(
        customer_ids=extract_customer_ids("question"),
        topics=match_topics_sql(CUSTOMER_TOPICS),
        base_topic=f"get({match_topics_sql(CUSTOMER_BASE_TOPICS)}, 0)",
        offers=f"array_compact({array_of(offer_exprs, 'string')})",
        numbers=extract_numbers("question"),
    )
    default_top_n = (
        f"IF(base_topic = 'budget', {DEFAULT_CAMPAIGN_SIZE}, {DEFAULT_LIST_LENGTH})"
    )
    count_index = "INT(array_position(numbers.is_count, true)) - 1"
    return questions.select("*", *parsed_columns).selectExpr(
        "* EXCEPT (question, numbers)",
        f"BIGINT(least(coalesce(get(numbers, {count_index}).value, {default_top_n}), 1e18)) AS top_n",
        f"filter(numbers, (number, place) -> place <> {count_index}) AS amounts",
    )


def route_questions(
    questions: DataFrame, topic_phrases: Mapping[str, Sequence[str]], catalog: Catalog
) -> DataFrame:
    """Replace ``question`` with ``topic``, ``subject``, ``budget`` and ``top_n``, returning one row per route.

    A question that mentions customers yields one row per customer and topic, a what-if question one row per offer, and
    any other question a single row. A question with no route yields one row with the topic ``unclear``.
    """
    parsed_df = parse_questions(
        questions,
        {
            topic: contains_any_phrase("question", phrases)
            for topic, phrases in topic_phrases.items()
        },
        catalog,
    )

    def build_route_sql(
        topic: str, subject: str = "NULL", budget: str = "NULL", top_n: str = "NULL"
    ) -> str:
        return f"CAST(struct({topic}, {subject}, {budget}, {top_n}) AS {_ROUTE_SCHEMA})"

    budget_expr = f"IF(base_topic = 'budget', coalesce(get(amounts, 0).value, {literal(DEFAULT_BUDGET)}), NULL)"
    routes_expr = f"""CASE
        WHEN size(customer_ids) > 0
            THEN flatten(transform(customer_ids, id -> transform(topics, topic -> {build_route_sql("topic", "id")})))
        WHEN base_topic = 'what_if' THEN transform(offers, offer -> {build_route_sql("base_topic", "offer")})
        WHEN base_topic IS NOT NULL THEN array({build_route_sql("base_topic", "NULL", budget_expr, "top_n")}) END"""
    keys = [name for name in questions.columns if name != "question"]
    return parsed_df.selectExpr(*keys, f"inline_outer({routes_expr})").fillna(
        {"topic": "unclear"}
    )

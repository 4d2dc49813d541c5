"""Customer-serving jobs: profiles, lookups, question routing and question answering."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from holdfast.learning.explaining import explain
from holdfast.operators import budget, profiles, questions, routing
from holdfast.operators.lookup import join_customers
from holdfast.operators.offers import Catalog
from holdfast.operators.reshape import union_all
from holdfast.runtime import (
    collect_at_most,
    in_parallel,
    materialize,
    ensure_min_partitions,
    run_concurrently,
)
from holdfast.sources.registry import ModelRegistry
from holdfast.sources.tables import read_customers, read_table

MAX_PHRASES = 10_000

# Customer columns required for rankings and offer pricing.
_CUSTOMER_BASE_COLUMNS = (
    "customer_id",
    "churn_probability",
    "tenure",
    "monthly_charges",
)


def customer_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a nested JSON profile for each customer."""
    return profiles.build_profiles(read_customers(spark, data_dir))


def requested_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer ID requested through the API with its request count and its profile, if one exists."""
    requests_df = (
        read_table(spark, data_dir, "api_requests")
        .select("request_id", "customer_id")
        .distinct()
    )
    return profiles.look_up_profiles(requests_df, read_customers(spark, data_dir))


def agent_question_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route chat and API questions to topics by matching the phrases in ``question_phrases``.

    Returns one row per intent in a question: a topic with its customer or offer, or with its budget and list length.
    A question with no recognised intent is labelled ``unclear``.
    """
    phrases_by_topic: dict[str, list[str]] = {}
    for row in collect_at_most(
        read_table(spark, data_dir, "question_phrases"), MAX_PHRASES, "phrases"
    ):
        phrases_by_topic.setdefault(row.topic, []).append(row.phrase)
    catalog = Catalog.from_table(read_table(spark, data_dir, "retention_policies"))
    sources = {
        "chat": read_table(spark, data_dir, "chat_questions"),
        "api": _read_service_questions(spark, data_dir),
    }
    questions_df = union_all(
        [
            df.selectExpr(f"'{name}' AS source", "request_id", "question")
            for name, df in sources.items()
        ]
    )
    return routing.route_questions(
        ensure_min_partitions(questions_df), phrases_by_topic, catalog
    ).distinct()


def agent_question_answers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Answer natural-language API questions, with one row per customer or offer mentioned, or per page of a list.

    Explanations are computed once per customer, and only for customers in the answers. The full customer base is
    ranked only if a question requires it.
    """
    return _answer_questions(
        spark, data_dir, model_dir, _read_service_questions(spark, data_dir)
    )


def chat_question_answers(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Answer dashboard chat questions using the same logic as API questions."""
    chat_df = read_table(spark, data_dir, "chat_questions").selectExpr(
        "*", "STRING(NULL) AS customer_id"
    )
    return _answer_questions(spark, data_dir, model_dir, chat_df)


def _read_service_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "api_requests").filter(
        "endpoint = '/agent/query'"
    )


def _answer_questions(
    spark: SparkSession, data_dir: str, model_dir: str | None, logged: DataFrame
) -> DataFrame:
    catalog = Catalog.from_table(read_table(spark, data_dir, "retention_policies"))
    classified_df, model, customers_df = run_concurrently(
        spark,
        lambda: materialize(
            questions.classify_questions(
                ensure_min_partitions(logged), catalog
            ).distinct()
        ),
        ModelRegistry(spark, data_dir, model_dir).load,
        lambda: read_customers(spark, data_dir),
    )

    def explain_customers(requested_df: DataFrame) -> DataFrame:
        selected_df = customers_df.join(
            requested_df.select("customer_id").distinct(), "customer_id", "left_semi"
        )
        return explain(
            catalog.best(model.score(selected_df)), model, customers_df
        ).with_factors()

    def build_answers(kind: str) -> DataFrame:
        questions_df = classified_df.filter(f"kind = '{kind}'")
        if kind == "customer":
            return questions.answer_customer_questions(
                questions_df,
                explain_customers(questions.explode_customer_mentions(questions_df)),
            )
        if kind == "budget":
            candidate_columns = (
                "customer_id",
                "churn_probability",
                "policy_name",
                "cost_cents",
                "roi_cents",
            )
            candidates_df = materialize(
                catalog.candidates(scored_df).select(*candidate_columns)
            )
            allocations_df = materialize(
                budget.allocate_budgets(
                    candidates_df, questions_df.select(*budget.PLAN_COLUMNS).distinct()
                )
            )
            factors_df = explain_customers(allocations_df).select(
                "customer_id", "factors"
            )
            return questions.answer_budget_questions(
                questions_df, join_customers(allocations_df, factors_df, "budget_cents")
            )
        if kind == "what_if":
            return questions.answer_offer_questions(
                questions_df, catalog.what_if(scored_df)
            )
        if kind == "unclear":
            return questions.request_clarification(questions_df, catalog)
        return questions.answer_ranking_questions(
            questions_df, scored_df, kind, max_customers_by_kind[kind]
        )

    max_customers_by_kind = {
        "customer": 0,
        **dict(classified_df.groupBy("kind").max("max_customers").collect()),
    }
    scored_df = model.score(customers_df).select(*_CUSTOMER_BASE_COLUMNS)
    if len(max_customers_by_kind.keys() & set(routing.CUSTOMER_BASE_TOPICS)) > 1:
        scored_df = materialize(scored_df)
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        in_parallel(spark, build_answers, max_customers_by_kind),
    )

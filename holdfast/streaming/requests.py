"""Streaming jobs that process scoring service requests."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from holdfast.functions.risk import format_percent, risk_segment
from holdfast.functions.sql import literal
from holdfast.functions.text import plain_decimal
from holdfast.operators.budget import DEFAULT_BUDGET
from holdfast.operators.lookup import join_customers
from holdfast.operators.offers import COST_EXPR, ROI_EXPR, Catalog
from holdfast.operators.trees import TreeModel
from holdfast.schema import to_ddl
from holdfast.sources.registry import ModelRegistry, TrainedModel
from holdfast.sources.store import Output, hash_bucket, get_path_fingerprint
from holdfast.sources.tables import read_customers, read_table, stream_table
from holdfast.streaming.batches import run_micro_batches

# HTTP status codes.
OK, NOT_FOUND, UNPROCESSABLE = 200, 404, 422

CUSTOMERS_PER_BUCKET = 250_000

_REQUEST_COLUMNS = ("request_id", "customer_id")


def predict_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Answer each ``/predict`` request once, with churn probability and risk segment or an error status.

    Returns the stored responses once the stream has caught up.
    """

    def build_predictions(
        model: TreeModel | TrainedModel, customers: DataFrame
    ) -> DataFrame:
        return model.score(customers).selectExpr(
            "customer_id",
            "round(churn_probability, 4) AS churn_probability",
            f"{format_percent('churn_probability')} AS churn_probability_pct",
            f"{risk_segment('churn_probability')} AS risk_segment",
            f"{model.version}L AS model_version",
        )

    requests = _stream_requests(spark, data_dir, "/predict", files_per_batch)
    validated_df = requests.selectExpr(
        *_REQUEST_COLUMNS, "customer_id IS NOT NULL AS is_valid"
    )
    cache = _ResponseCache(
        ModelRegistry(spark, data_dir, model_dir),
        Output(spark, output_dir),
        build_predictions,
    )
    return _process_requests(validated_df, cache, poll_every)


def policy_request_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    files_per_batch: int | None = None,
    poll_every: str | None = None,
) -> DataFrame:
    """Respond to each unique ``/policy`` request with the best offer and its ROI, or an error status.

    The budget is validated and echoed in the response but does not constrain the offer. Returns the stored responses
    once the stream has caught up.
    """

    def build_offers(
        model: TreeModel | TrainedModel, customers: DataFrame
    ) -> DataFrame:
        catalog = Catalog.from_table(read_table(spark, data_dir, "retention_policies"))
        return catalog.best(model.score(customers)).selectExpr(
            "customer_id", "risk_segment", "policy_id", COST_EXPR, ROI_EXPR
        )

    validated_df = _stream_requests(
        spark, data_dir, "/policy", files_per_batch
    ).selectExpr(
        *_REQUEST_COLUMNS,
        f"nvl2(budget, {plain_decimal('budget')}, {literal(DEFAULT_BUDGET)}) AS available_budget",
        "customer_id IS NOT NULL AND (available_budget >= 0) IS TRUE AS is_valid",
    )
    registry = ModelRegistry(spark, data_dir, model_dir)
    return _process_requests(
        validated_df,
        _ResponseCache(
            registry, Output(spark, output_dir), build_offers, "retention_policies"
        ),
        poll_every,
    )


class _ResponseCache:
    """Precomputed responses, bucketed by customer ID and rebuilt when the model or an input table changes."""

    def __init__(
        self,
        registry: ModelRegistry,
        output: Output,
        build_fn: Callable[..., DataFrame],
        *extra_tables: str,
    ):
        self.output = output
        self._registry = registry
        self._build = build_fn
        self._paths = [
            f"{registry.data_dir}/{name}.parquet"
            for name in ("subscribers", *extra_tables)
        ]
        self._made_from = None
        self._refresh()

    def near(self, requests: DataFrame) -> DataFrame:
        """Refresh the cache if stale and return all responses in the requested customers' buckets."""
        self._refresh()
        buckets_df = requests.select(
            hash_bucket("customer_id", self._n_buckets)
        ).distinct()
        (bucket_col,) = buckets_df.columns
        return self._stored.filter(
            col(bucket_col).isin([bucket for (bucket,) in buckets_df.collect()])
        ).drop(bucket_col)

    def _refresh(self) -> None:
        spark = self.output.spark
        version = self._registry.served().model_version
        if (
            cache_key := (
                version,
                [get_path_fingerprint(spark, path) for path in self._paths],
            )
        ) != self._made_from:
            customers = read_customers(spark, self._registry.data_dir)
            responses_df = self._build(self._registry.load(version), customers)
            self.dtypes, self._n_buckets = (
                responses_df.dtypes,
                customers.count() // CUSTOMERS_PER_BUCKET + 1,
            )
            bucketed_df = responses_df.select(
                "*", hash_bucket("customer_id", self._n_buckets)
            )
            bucket_col = bucketed_df.columns[-1]
            self._stored = self.output.table("answers").replace(
                bucketed_df.hint("rebalance", bucket_col), None, [bucket_col]
            )
            self._made_from = cache_key


def _stream_requests(
    spark: SparkSession, data_dir: str, endpoint: str, files_per_batch: int | None
) -> DataFrame:
    return stream_table(spark, data_dir, "api_requests", files_per_batch).filter(
        f"endpoint = '{endpoint}'"
    )


def _process_requests(
    requests: DataFrame, cache: _ResponseCache, poll_every: str | None
) -> DataFrame:
    payload_types = {
        name: dtype
        for name, dtype in requests.dtypes + cache.dtypes
        if name not in (*_REQUEST_COLUMNS, "is_valid")
    }
    schema = (
        f"request_id bigint, customer_id string, status int, {to_ddl(payload_types)}"
    )
    responses_table = cache.output.table("responses", schema=schema)

    def process_batch(batch_df: DataFrame, batch_tag: str) -> None:
        lookup_df = cache.near(batch_df).selectExpr("*", "true AS is_known")
        responses_df = join_customers(batch_df, lookup_df, "request_id").selectExpr(
            *_REQUEST_COLUMNS,
            f"CASE WHEN NOT is_valid THEN {UNPROCESSABLE} WHEN is_known THEN {OK} ELSE {NOT_FOUND} END AS status",
            *(f"IF(status = {OK}, {name}, NULL) AS {name}" for name in payload_types),
        )
        responses_table.add(responses_df, batch_tag, look_back=1)

    run_micro_batches(
        requests.dropDuplicates(["request_id"]), cache.output, process_batch, poll_every
    )
    return responses_table.read()

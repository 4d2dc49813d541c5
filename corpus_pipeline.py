"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack."""

from pyspark.sql import DataFrame, SparkSession

from holdfast.llm import stages
from holdfast.llm.tables import read_corpus_table
from holdfast.sources.store import Output

STAGES = [
    ("quality_rules", stages.filter_quality),
    ("near_dedup", stages.deduplicate),
    ("secret_scan", stages.redact),
    ("source_mix", stages.mix_sources),
    ("packing", stages.pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage's output is written as Parquet under the stage name and read back by the next stage. ``output_dir``
    defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output = Output(spark, output_dir)
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.publish(name, stage(spark, docs, sf_dir))
    return docs

"""Helpers for building small test corpora. All texts are synthetic."""

import random
import string

import pyarrow.parquet as pq

from holdfast.runtime import create_local_dataframe

DOCUMENT_SCHEMA = "doc_id long, text string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Çà et là, naïve ΟΔΟΣ İstanbul é ́ 😀 中文 \x00\x1f\x85 it's",
    "x" * 20_000,
    "line\nline\n\n \n \nline\r\nline\x0bword\x0cword",
    "a b c d e " * 40,
]


def generate_text(seed, n_words: int) -> str:
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase + "éß", k=rng.randint(1, 9)))
        for _ in range(n_words)
    )


def apply_random_edits(text: str, seed, n_edits: int) -> str:
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def make_documents_df(spark, texts, partitions: int = 3):
    return make_df(
        spark,
        [(doc_id, text, "web") for doc_id, text in enumerate(texts)],
        partitions=partitions,
    )


def make_df(spark, rows, schema: str = DOCUMENT_SCHEMA, partitions: int = 3):
    return create_local_dataframe(spark, rows, schema).repartition(partitions)


def with_conflicting_columns(frame, *column_names: str):
    return frame.selectExpr("*", *(f"'clash' AS `{name}`" for name in column_names))


def write_tables(spark, data_dir, **tables) -> str:
    for table_name, df in tables.items():
        df.write.parquet(f"{data_dir}/{table_name}.parquet")
    return str(data_dir)


def read_input_rows(data_dir: str, table_name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def by_id(frame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in frame.collect()}

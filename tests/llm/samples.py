"""Synthetic test documents and pure-Python reference implementations for verifying results."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

# Names that collide with the operators' output or intermediate columns.
CONFLICTING_COLUMN_NAMES = """
    counts measured Kept failed_rules pii_spans lang_pred SCORE strength key shard order size target
    taken node component component_id n_shingles count rows page host path rule verdict chain place
    token_ids digest vector original _key_hash
""".split()


def generate_prose(seed: int, num_words: int) -> str:
    """Generate deterministic English-like sentences from synthetic words."""
    rng = random.Random(seed)
    syllables = (
        "th er in on an re he ed nd ha at en es ou ing tion ble ly sh wh".split()
    )

    def generate_word(position: int) -> str:
        if rng.random() < 0.35:
            word = rng.choice("the of and to a in is that".split())
        else:
            word = "".join(rng.choices(syllables, k=rng.randint(2, 4)))
        return (
            word.title() if position % 11 == 0 else word + "." * (position % 11 == 10)
        )

    return " ".join(map(generate_word, range(num_words))).rstrip(".") + "."


LONG_TEXT = generate_prose(1, 40_000)
EDGE_CASE_DOCUMENTS = [
    (1, generate_prose(2, 120), "en", "web", 1),
    (1, generate_prose(2, 120), "en", "web", 1),
    (2, generate_prose(2, 120), None, None, None),
    (3, None, "en", "web", None),
    (4, "", "en", "", 0),
    (5, " \t\n\x0b\x0c\r", "en", "web", 6),
    (6, LONG_TEXT, "en", "books", len(LONG_TEXT)),
    (7, "x" * 70_000, "en", "books", 70_000),
    (8, "\ufeff😀 naïve\u00a0İ \x00 ß\uffff 1234", "fr", "web", 21),
    (9, generate_prose(3, 90), "en", "web", 1),
    (9, generate_prose(4, 90), "en", "web", 1),
    (None, generate_prose(5, 90), "en", "web", 1),
    (None, None, None, None, None),
]


def make_df(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table, schema).repartition(3)


def make_text_df(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts), "doc_id long, text string")


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("mine") for name in CONFLICTING_COLUMN_NAMES})


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            node = parents[node]
        return node

    for src, dst in edges:
        min_root, max_root = sorted((find_root(src), find_root(dst)))
        parents[max_root] = min_root
    return {node: find_root(node) for node in parents}


def run_corpus_sql(sql: str, corpus_dir: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in ("documents", "pages"):
            conn.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        return conn.sql(sql).to_arrow_table()

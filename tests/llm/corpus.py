"""Helpers for building small corpora. All texts, names, addresses and numbers in the corpus tests are synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = "th er on an re he in ed nd ha at en es of or nt ea ti to it st io le is ou ar as de rt ve".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t",
    "?!",
    "\x00",
    "É",
    "\U0001f6eb 漢字 naïve",
    "x" * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row key digest score spans node root bucket serial kept class_id n_rows size draw stratum position part "
    "term kind wide n_tokens length copies group task ids scope vector _salt a.b"
).split()


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[Sequence[object]]
) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def make_documents_df(
    spark: SparkSession, texts: Iterable[str | None], ids: Iterable[int | None] = ()
) -> DataFrame:
    """Create a documents DataFrame with the given IDs, or sequential IDs from 0 by default."""
    return make_df(
        spark, "doc_id long, text string", zip(ids, texts) if ids else enumerate(texts)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            lit(name).alias(name)
            for name in CONFLICTING_COLUMN_NAMES
            if name not in df.columns
        ),
    )


def generate_words(
    num_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    ]


def generate_text(
    num_words: int, seed: object, syllables: Sequence[str] = SYLLABLES
) -> str:
    return " ".join(generate_words(num_words, seed, syllables))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> Mapping[int, int]:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(name in plan for name in ("EvalPython", "InPandas", "InArrow"))

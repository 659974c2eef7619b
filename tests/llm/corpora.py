"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.comparison import make_df

# Column names used by the operators themselves, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    "kept",
    "score",
    "words",
    "n_words",
    "n_tokens",
    "ids",
    "node",
    "component",
    "component_id",
    "spans",
    "row",
    "key",
    "host",
    "path",
    "rule",
    "verdict",
    "term",
    "count",
    "item_id",
    "contaminated",
    "variant",
    "known",
    "draw",
    "member",
    "depth",
    "tokens",
    "place",
    "digest",
    "size",
    "tree",
    "hash",
    "leaf",
    "position",
    "proof",
    "claimed",
    "back`tick, dot.and space",
)
ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(
    seed: object,
    n_words: int,
    syllables: str = "ba de ki lo mu na pe ri so tu va ze gol han fir",
) -> str:
    """Generate random words of one to three syllables, deterministically for a given seed."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(syllables.split(), k=rng.choice((1, 2, 3, 3))))
        for _ in range(n_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters only, then apply `split_words`."""
    return split_words((text or "").translate(ASCII_LOWER))


def make_edge_case_rows(
    long_text_words: int = 60_000,
) -> list[tuple[int | None, str | None]]:
    """Return rows with null, empty, blank, Unicode and very long text, a duplicate row, and duplicate and null IDs."""
    return [
        (9000, None),
        (9001, ""),
        (9002, " \t\n\x0b\x0c\r "),
        (9003, "\ufeffÉté\u00a0日本語 😀 \x00 nul\u2028İß"),
        (9004, generate_text("long", long_text_words)),
        (9005, "x" * 30_001),
        (9006, generate_text("twice", 70)),
        (9006, generate_text("twice", 70)),
        (9007, generate_text("one version", 70)),
        (9007, generate_text("another version", 70)),
        (None, generate_text("no id", 70)),
        (-(2**63), "One"),
    ]


def make_documents_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions and extra columns that test for name collisions."""
    docs = make_df(spark, schema, rows).repartition(3)
    return docs.withColumns(
        {
            name: F.lit("extra")
            for name in CONFLICTING_COLUMNS
            if name not in docs.columns
        }
    )


def write_table(
    directory: Path, name: str, schema: str, rows: Iterable[Sequence]
) -> str:
    """Write rows to the Parquet table `name` and return the containing directory."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
    pq.write_table(table, directory / f"{name}.parquet")
    return str(directory)

"""Small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from cartledger.schemas import build_schema
from tests.support import make_df

DOCUMENT_SCHEMA = build_schema(doc_id="long", text="string")
SYLLABLES = ["an", "ble", "ch", "do", "en", "é", "ing", "or", "ß", "st", "th", "tion"]

# Column names that the operators use internally, plus one that needs quoting.
COLLIDING_COLUMNS = (
    "row place digest keep_id group_size kept doc_key bytes spans start bucket lookup_key "
    "measures score n_words host path keys value node item role length tokens odd.name"
).split()


def generate_text(seed: object, num_words: int) -> str:
    """Generate ``num_words`` random words. Texts from different seeds share no long spans."""
    rng = random.Random(str(seed))
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\x0b\x0c"),
    (4, "one"),
    (5, "One"),
    (
        6,
        "É İ ΣΑΣ é\u00a0x\u2003y\x1cz\x00 e\u0301 😀 🫠 ▁ ▁▁a <s> <|endoftext|> it's 12,5",
    ),
    (7, "  # a *  \n\n# a *\n \n \n# a *\n<b>|$%& "),
    *[(8, generate_text("repeated row", 120))] * 2,
    (9, generate_text("first with this id", 90)),
    (9, generate_text("second with this id", 90)),
    (None, generate_text("no id", 100)),
    (None, generate_text("shared", 100)),
    (None, None),
    (0, generate_text("shared", 100)),
    (-(2**63), generate_text("least id", 20)),
    (2**63 - 1, generate_text("shared", 100)),
    (10, "ab " * 700),
    (11, "x" * 5000),
    (12, generate_text("very long", 220_000)),
]


def make_docs_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, rows, DOCUMENT_SCHEMA)


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Append ``COLLIDING_COLUMNS`` to ``df``. The first is null; the rest hold their own names."""
    literals = [lit(None).cast("string"), *map(lit, COLLIDING_COLUMNS[1:])]
    return df.select(
        "*", *(value.alias(name) for name, value in zip(COLLIDING_COLUMNS, literals))
    )


def with_colliding_values(rows: Iterable[tuple]) -> list[tuple]:
    return [(*row, None, *COLLIDING_COLUMNS[1:]) for row in rows]


def read_sample_rows(data_dir: str) -> list[tuple]:
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return list(
        zip(table["doc_id"].to_pylist(), table["text"].to_pylist(), strict=True)
    )


def tokenizer_file(name: str) -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)

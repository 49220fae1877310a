"""Test corpus builders. All texts in these tests are synthetic."""

import re
from collections.abc import Iterable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

DOCUMENTS = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pé ri so tü va we xi yo zu".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "Two  WORDS ",
    "ÉCOLE école   İß \x85 \x1c 📈 日本語, \x00 end.",
    "same\nsame\n\n \n \nsame\r\nsame #*$%&|<>",
    "loop " * 60,
    "x" * 3000,
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words, a few of which occur frequently."""
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1, 5, n_words)
    syllables = np.split(rng.choice(SYLLABLES, lengths.sum()), np.cumsum(lengths)[:-1])
    separators = rng.choice(
        [" ", ", ", ". ", ".\n"], n_words, p=[0.85, 0.05, 0.08, 0.02]
    )
    return "".join(
        "".join(word) + sep for word, sep in zip(syllables, separators)
    ).strip()


def make_corpus(
    spark: SparkSession, texts: Iterable[str | None | Mapping]
) -> DataFrame:
    """Build a multi-partition corpus with IDs starting at 0. A mapping can set any column."""
    rows = [
        {"doc_id": doc_id, **(text if isinstance(text, Mapping) else {"text": text})}
        for doc_id, text in enumerate(texts)
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows, DOCUMENTS)).repartition(
        3, "doc_id"
    )


def collect_by_id(df: DataFrame, *columns: str, key: str = "doc_id") -> dict:
    """Map each ID to its column value, or to a tuple for multiple columns. IDs must be unique."""
    rows = df.select(key, *columns).collect()
    result = {row[0]: row[1:] if len(columns) > 1 else row[1] for row in rows}
    assert len(result) == len(rows)
    return result

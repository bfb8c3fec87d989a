"""Small test corpora. All words and texts are synthetic."""

import random
import re
from pathlib import Path

from pyarrow import parquet
from pyspark.sql import DataFrame, SparkSession

from tests.building import make_df

TEXTS_SCHEMA = "doc_id bigint, text string"
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"

_SYLLABLES = "ka lo mi tu ren sa vo ni del pa ñe ür".split()
VOCABULARY = [
    a + b + c for a in _SYLLABLES for b in _SYLLABLES for c in ("", "n", "st")
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    " Two  words ",
    "it's 3.5%, isn't it?!\n\n  Next\r\nline\n",
    "no\u00a0 break\u2003 \u3000 wide\x85 x\x1c y",
    "日本語のテキスト 🚉🚉 ÀÉÎ İstanbul \x00 nul",
    "a▁b ▁ <s> <0x41> a  <|endoftext|>. b",
]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 120) -> str:
    """Generate sentences of synthetic words with a Zipf-like frequency distribution."""
    rng = random.Random(seed)
    words = rng.choices(
        VOCABULARY, [1 / (3 + rank) for rank in range(len(VOCABULARY))], k=length
    )
    return " ".join(word + rng.choice([".", ".\n", *[""] * 14]) for word in words)


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a DataFrame of documents, using each text's index as its ``doc_id``."""
    return make_df(spark, list(enumerate(texts)), TEXTS_SCHEMA)


def read_sample_texts(tables_dir: str) -> list[str | None]:
    return parquet.read_table(f"{tables_dir}/documents.parquet")["text"].to_pylist()


def collect_by_id(df: DataFrame, key: str = "doc_id") -> dict:
    return {row[key]: row for row in df.collect()}


def write_table(df: DataFrame, folder: Path, name: str) -> str:
    df.write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)

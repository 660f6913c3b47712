"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

COMMON_WORDS = "the of and to a in is it".split()
# Covers null, empty and blank text, Unicode whitespace and scripts, a duplicate row, a duplicate ID and a null ID.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "no break space\x1cstays\x85inside \x00 null"),
    (9006, "Ünïcödé 日本語のテキスト 🙂🙂 İstanbul ẞ ǅ é"),
    (9007, "a row that comes twice in the table"),
    (9007, "a row that comes twice in the table"),
    (9008, "the first text under a shared id"),
    (9008, "and quite another one under that id"),
    (None, "a row that has no id at all"),
    (-5, "a negative id"),
    (2**63 - 1, "the greatest id"),
]
# Column names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "row key node size count n_words kept score spans runs variant offset start length hash item address bucket "
    "document group component label words word rank number slice entry found v0 x"
).split()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, num_words: int) -> str:
    """Generate sentences that mix random synthetic words with common English words."""
    rng = random.Random(seed)

    def generate_word() -> str:
        return "".join(rng.choices("aeioulmnrstk", k=rng.randint(3, 8)))

    words = [
        rng.choice(COMMON_WORDS) if rng.random() < 0.3 else generate_word()
        for _ in range(num_words)
    ]
    return " ".join(
        word.capitalize() if i % 11 == 0 else word + "." if i % 11 == 10 else word
        for i, word in enumerate(words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Return ``text`` with ``num_edits`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for i in rng.sample(range(len(words)), num_edits):
        words[i] = f"edit{seed}x{i}"
    return " ".join(words)


def documents(
    spark: SparkSession,
    rows: list[tuple],
    clashing: bool = False,
    lang: str | None = "en",
) -> DataFrame:
    """Build a three-partition DataFrame from ``(doc_id, text)`` rows. ``clashing`` adds ``CONFLICTING_COLUMNS``."""
    columns = {
        "doc_id": [row[0] for row in rows],
        "text": [row[1] for row in rows],
        "lang": [lang] * len(rows),
    }
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    docs = spark.createDataFrame(pa.table(columns, schema)).repartition(3)
    return (
        docs.withColumns({name: lit(name) for name in CONFLICTING_COLUMNS})
        if clashing
        else docs
    )


def read_table_rows(
    data_dir: str,
    table: str = "documents",
    columns: tuple[str, ...] = ("doc_id", "text"),
) -> list[tuple]:
    rows = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def has_no_python_udfs(df: DataFrame) -> bool:
    return not re.search(
        "Python|Pandas|InArrow", df._jdf.queryExecution().executedPlan().toString()
    )

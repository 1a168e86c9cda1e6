"""Small test corpora and reference implementations of the text rules. All texts are synthetic."""

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from perkmill.sources.dataset import table_path
from tests.support import data_folder, make_df, to_tuples

# Column names the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "row",
        "rank",
        "digest",
        "holder",
        "keeper",
        "winner",
        "matches",
        "score",
        "kept",
        "key",
    ),
    *("ids", "node", "grade", "host", "verdict", "parent", "s", "a.b"),
)


def random_text(
    seed: object, num_words: int, syllables: str = "ba de fi go ku la me ni po ru"
) -> str:
    """Generate random words of one to four syllables."""
    rng = random.Random(str(seed))
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


def replace_words(text: str, seed: object, num_replacements: int) -> str:
    """Replace randomly chosen words in the text with random tokens."""
    rng = random.Random(str(seed))
    words = text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


EDGE_CASE_ROWS = [
    (None, None),
    (None, random_text("no id", 60)),
    (-1, None),
    (-2, ""),
    (-3, " \t\r\n\v\f "),
    (-4, "One"),
    (-5, "oNE"),
    (-6, "Été\xa0à Zürich 🚴 \0 İ"),
    (-7, random_text("twice", 60)),
    (-7, random_text("twice", 60)),
    (-8, random_text("one id", 50)),
    (-8, random_text("two texts", 50)),
    (-(2**63), random_text("very long", 200_000)),
    (2**63 - 1, "a" * 70_000),
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add columns likely to expose name collisions in the operators."""
    return df.withColumns(
        {name: F.lit(name) for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows, extra_schema: str = "") -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with conflicting columns added."""
    return with_conflicting_columns(
        make_df(spark, f"doc_id bigint, text string{extra_schema}", rows).repartition(3)
    )


def binary(texts) -> pa.Array:
    """Encode texts as an Arrow binary array, the format Spark tasks receive."""
    return pa.array([(text or "").encode() for text in texts], pa.binary())


def lowered(text: str | None) -> str:
    """Lowercase ASCII letters only."""
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def words_of(text: str | None) -> list[str]:
    """Lowercase ASCII letters and tokenize on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", lowered(text))


def make_shingles(words: list[str], width: int) -> set[tuple[str, ...]]:
    """Return the word n-grams. A non-empty input shorter than `width` gives a single shingle."""
    starts = range(max(len(words) - width + 1, 1)) if words else ()
    return {tuple(words[start : start + width]) for start in starts}


def read_shared_table(name: str, *columns: str, scale: str = "sf0.01") -> pa.Table:
    """Read a shared corpus table as an Arrow table."""
    return pq.read_table(
        table_path(data_folder(scale), name), columns=list(columns) or None
    )


def query_sorted_rows(sql: str, **tables: pa.Table) -> list[tuple]:
    """Run a DuckDB query over Arrow tables and return the sorted rows."""
    with duckdb.connect() as conn:
        for name, table in tables.items():
            conn.register(name, table)
        return sorted(to_tuples(conn.sql(sql).to_arrow_table()))


def sort_rows(rows) -> list[tuple]:
    """Sort expected rows in the same order as `collect_sorted`, with nulls first."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])

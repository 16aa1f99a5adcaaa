"""Small test corpora and brute-force reference implementations. All texts are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Column names that the operators use internally, for testing name collisions.
CLASHING_COLUMNS = (
    "identity document digest size copies kept score start length row node".split()
)

_SYLLABLES = "ba ké li mo nu ra si to ve zü an er in th ou".split()


def random_words(count: int, seed: int) -> list[str]:
    """Generate random words. Lists with different seeds share no significant word sequence."""
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(count)]


def random_text(word_count: int, seed: int) -> str:
    return " ".join(random_words(word_count, seed))


def edge_case_rows(first_id: int) -> list[tuple[int | None, str | None]]:
    """Return null, empty, blank, one-word and very long texts, a duplicate row and a null ID."""
    texts = [
        None,
        "",
        " \t\n ",
        "word",
        "x" * 200_000,
        random_text(40_000, 9001),
        "😀 é́ \x00 世界",
    ]
    rows = list(enumerate([*texts, random_text(60, 9002)], first_id))
    return [*rows, rows[-1], (None, random_text(60, 9003))]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a two-partition DataFrame of IDs, texts, optional sources and ``CLASHING_COLUMNS``."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    row_dicts = [dict(zip(schema.names, row, strict=False)) for row in rows]
    table = pa.Table.from_pylist(row_dicts, schema)
    extra_columns = {name: lit("extra") for name in CLASHING_COLUMNS}
    return spark.createDataFrame(table).coalesce(2).withColumns(extra_columns)


def brute_force_components(
    num_nodes: int, edges: Iterable[tuple[int, int]]
) -> list[tuple[int, int]]:
    """Return each node's degree and the smallest node in its connected component."""
    neighbours = defaultdict(set)
    for left, right in edges:
        neighbours[left].add(right)
        neighbours[right].add(left)
    roots = {}
    for node in range(num_nodes):
        stack = [node]
        while stack:
            if (current := stack.pop()) not in roots:
                roots[current] = node
                stack += neighbours[current]
    return [(len(neighbours[node]), roots[node]) for node in range(num_nodes)]


def fetch_sql_rows(sql: str, data_dir: str, table: str) -> list[tuple]:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return sorted(connection.sql(sql).fetchall())

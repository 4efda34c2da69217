"""Helpers for building small test corpora. All texts and addresses are synthetic."""

import random
import re

import duckdb

from tallywheel.llm.statements import load_sql
from tallywheel.operators.frames import create_small_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va é ñ ü".split()
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "two words",
    "Ünï 😀 中文\u00a0x\u2028y\x00z",
    "a\x0bb\x0cc d",
    "x" * 5000,
]


def prose(seed, n_words=120):
    """Generate seeded text from synthetic words, with punctuation and line breaks."""
    rng = random.Random(seed)
    words = (
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 2, 1])[0] for word in words
    ).rstrip()


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def documents(spark, texts, ids=None, langs=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    rows = zip(
        ids,
        texts,
        langs or ["en"] * len(texts),
        sources or ["web"] * len(texts),
        strict=True,
    )
    return create_small_df(
        spark,
        [(*row, None if row[1] is None else len(row[1])) for row in rows],
        DOCUMENTS_SCHEMA,
    )


def with_conflicting_columns(df, *extra_names):
    """Add columns that collide with the operators' temporary columns, plus one whose name needs quoting."""
    column_names = (
        "input_row",
        "salt",
        "offset",
        "identity",
        "place",
        "group",
        "odd.name",
        *extra_names,
    )
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in column_names))


def run_statement(input_dir, name):
    """Run the named corpus SQL query in DuckDB and return the result as an Arrow table."""
    with duckdb.connect() as connection:
        for table in ("documents", "pages"):
            connection.read_parquet(f"{input_dir}/{table}.parquet").create_view(table)
        return connection.sql(load_sql(name)).to_arrow_table()


def least_reachable(nodes, edges):
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        parent[high] = low
    return {node: find_root(node) for node in nodes}

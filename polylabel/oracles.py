"""Reference SQL for DuckDB, and a comparison of Spark results with it.

The statements themselves live in ``polylabel.plans.reference_sql``; this
module registers the input tables as DuckDB views and compares result sets
as multisets of rows, with doubles rounded.
"""

from __future__ import annotations

import math
import os

from polylabel.plans import reference_sql

TABLES = ["plot_dump", "cast_dump", "keyword_dump", "genre_dump", "label_vocab", "run_archive", "documents"]


def all_sql() -> dict[str, str]:
    """``{query name: SQL}`` for every query with reference SQL."""
    return reference_sql.by_query()


def duckdb_rows(directory: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in DuckDB over the tables of ``directory``."""
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(directory, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, places: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, places) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def normalise(rows, places: int = 6) -> list[tuple]:
    """Rows as sorted tuples with doubles rounded to ``places`` decimals."""
    out = [tuple(_norm(v, places) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in r))


def compare(spark_df, directory: str, sql: str, places: int = 6) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the reference SQL; returns (equal, message)."""
    cols, expected = duckdb_rows(directory, sql)
    got_cols = spark_df.columns
    if list(cols) != list(got_cols):
        return False, f"columns differ: spark {got_cols} vs sql {cols}"
    got = normalise([tuple(r) for r in spark_df.collect()], places)
    exp = normalise(expected, places)
    if got == exp:
        return True, f"{len(got)} rows equal"
    gs, es = set(got), set(exp)
    only_g = [r for r in got if r not in es][:3]
    only_e = [r for r in exp if r not in gs][:3]
    return False, f"{len(got)} vs {len(exp)} rows; only spark: {only_g}; only sql: {only_e}"

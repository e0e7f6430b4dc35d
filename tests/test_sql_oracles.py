"""Each query that SQL can state is compared with its SQL, run by DuckDB over
the same Parquet tables: the clean small tables and the odd ones (nulls,
repeated rows and repeated keys)."""

from __future__ import annotations

from pathlib import Path

import pytest

from cohortlens.plans import model_queries, preparation_queries, segment_queries
from helpers import diff_summary, duckdb_rows, row_counter, spark_rows

SQL_DIR = Path(__file__).resolve().parents[1] / "cohortlens" / "plans" / "sql"
SQL_FILES = sorted(SQL_DIR.glob("*.sql"))
TABLES = ("buyers", "listings", "dashboard_selections")


def query_function(name: str):
    for module in (preparation_queries, segment_queries, model_queries):
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("sql_file", SQL_FILES, ids=[p.stem for p in SQL_FILES])
def test_query_matches_sql(spark, data_root, folder, sql_file):
    data_dir = data_root / folder if (data_root / folder).exists() else data_root.parent / folder
    if not (data_dir / "buyers.parquet").exists():
        pytest.skip(f"no tables in {data_dir}")
    tables = {t: str(data_dir / f"{t}.parquet") for t in TABLES}
    sql_cols, sql_rows = duckdb_rows(sql_file.read_text(), tables)
    df = query_function(sql_file.stem)(spark, str(data_dir))
    cols, rows = spark_rows(df)
    assert cols == sql_cols
    got, want = row_counter(rows), row_counter(sql_rows)
    assert got == want, diff_summary(got, want)

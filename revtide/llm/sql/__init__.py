"""DuckDB reference SQL for some of the corpus queries, used by the tests to compute expected results."""

from pathlib import Path

SQL_FOLDER = Path(__file__).parent

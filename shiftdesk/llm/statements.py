"""Independent DuckDB reference implementations of the corpus queries expressible in SQL, used to validate Spark."""

from pathlib import Path

SQL_STATEMENTS = {
    path.stem: path.read_text(encoding="utf-8")
    for path in sorted(Path(__file__).parent.glob("sql/*.sql"))
}

"""Writing results as headerless text and CSV, in a stable line order. A folder that exists is never written to."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, order: list[str], text_col: str = "line") -> None:
    """Write one text line per row, globally sorted by ``order`` (range-partitioned sort, no single task)."""
    lines.orderBy(*order).select(text_col).write.text(path)


def write_csv(df: DataFrame, path: str, order: list[str] | None = None) -> None:
    """Headerless CSV (no index); fields containing commas are quoted."""
    if order:
        df = df.orderBy(*order)
    df.write.option("header", "false").csv(path)

"""CSV output folders.

``single_file=True`` gives exactly one part file, as the batch scorer's
consumers expect. It adds one exchange after scoring (``repartition(1)``), so
scoring itself stays parallel and only the final write runs in one task;
``coalesce(1)`` would pull the whole scoring into that single task. For large
outputs use ``single_file=False``: one part file per partition, written in
parallel.

Text is written so that it reads back unchanged: no white-space trimming,
quotes doubled, NULL as an empty field and the empty string as ``""``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

WRITE_OPTIONS = {
    "escape": '"',
    "quote": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


def write_csv(df: DataFrame, path: str, single_file: bool = True, header: bool = False) -> None:
    """Replace the folder ``path`` with ``df`` as CSV part files."""
    out = df.repartition(1) if single_file else df
    (
        out.write.mode("overwrite")
        .options(**WRITE_OPTIONS)
        .option("header", "true" if header else "false")
        .csv(path)
    )

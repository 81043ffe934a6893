"""The headerless CSV sink."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame

#: Rows of one part file.  A file whose texts may hold line breaks is read by one task.
FILE_ROWS = 500_000


def write_csv(
    df: DataFrame,
    path: str,
    single_file: bool = True,
    order_by: Sequence[Column | str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as headerless CSV to the folder ``path``.

    By default the folder must not exist yet, so an earlier report is never
    overwritten.  With ``single_file`` the output is one part file, sorted and
    written in a single task while everything before it stays parallel, so use it for report-sized outputs.  Fact-sized outputs
    should pass ``single_file=False`` and get part files of up to ``FILE_ROWS``
    rows, one or more per partition (each partition sorted within itself when
    ``order_by`` is given).
    """
    if single_file:
        out = df.repartition(1)
        out = out.sortWithinPartitions(*order_by) if order_by else out
    else:
        out = df.sortWithinPartitions(*order_by) if order_by else df
    writer = out.write if single_file else out.write.option("maxRecordsPerFile", FILE_ROWS)
    (
        writer.mode(mode)
        .option("header", "false")
        # Keep text byte for byte: the CSV writer trims white space by default.
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .option("escape", '"')
        .csv(path)
    )

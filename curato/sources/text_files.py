"""Text files as numbered lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curato.sources.json_files import folder_date, relative_path


def whole_lines(texts: DataFrame, root: str) -> DataFrame:
    """(file_path, line_no, batch_date, line) of files in dated folders, each read as one ``value``.

    Reading a file whole makes its line numbers exact; a trailing newline does not make an extra line.
    """
    body = F.regexp_replace(F.col("value"), r"\r?\n\z", "")
    return (texts.withColumns({"file_path": relative_path(root), "batch_date": folder_date()})
            .select("file_path", "batch_date", F.posexplode(F.split(body, r"\r?\n")).alias("pos", "line"))
            .select("file_path", (F.col("pos") + 1).cast("int").alias("line_no"), "batch_date", "line"))

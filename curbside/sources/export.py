"""Export a time range of a log table as CSV."""

import uuid
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from curbside.functions.columns import ColumnLike
from curbside.functions.times import wall_clock
from curbside.operators.dedupe import latest_per_key
from curbside.operators.reshape import star
from curbside.sources import files
from curbside.sources.formats import CSV_WITH_HEADER

_MARKER = "_EXPORT"


def dump_table(
    df: DataFrame,
    output_dir: str,
    time_column: str,
    until: datetime,
    since: datetime | None = None,
    days_back: int = 7,
    latest_per: Sequence[str] = (),
    latest_by: Sequence[str] = (),
    where: ColumnLike = "true",
    columns: Sequence[str] = ("*",),
    deprecated: Sequence[str] = (),
) -> DataFrame:
    """Export rows in the time range (`since`, `until`] as CSV with a header, and read them back.

    Without `since`, the range is the last `days_back` days. With `latest_per`, rows are first
    deduplicated to the latest per key, so a key is omitted if its latest row is filtered out.

    Files are staged in a sibling directory and then renamed, so `output_dir` never holds a partial
    export. Any previous export is kept in a sibling directory prefixed with an underscore.
    """
    if latest_per:
        df = latest_per_key(df, latest_per, latest_by or [time_column])
    ts = wall_clock(time_column)
    start = since or until - timedelta(days=days_back)
    filtered_df = df.where((ts > wall_clock(start)) & (ts <= wall_clock(until))).where(
        where
    )
    export_df = filtered_df.select(*star(filtered_df.select(*columns), deprecated))
    _replace_export_folder(export_df, output_dir.rstrip("/"))
    return CSV_WITH_HEADER.read(df.sparkSession, [output_dir], export_df.schema)


def _replace_export_folder(df: DataFrame, output_dir: str) -> None:
    spark, (parent, separator, name) = df.sparkSession, output_dir.rpartition("/")
    if (
        existing_names := files.list_names(spark, output_dir)
    ) and _MARKER not in existing_names:
        raise FileExistsError(f"{output_dir} holds something other than an export")
    sibling_prefix = f"{parent}{separator}_{name}-{uuid.uuid4().hex[:12]}"
    CSV_WITH_HEADER.writer(df).save(f"{sibling_prefix}-draft")
    files.publish_text(spark, f"{sibling_prefix}-draft/{_MARKER}", "")
    if files.exists(spark, output_dir):
        files.rename(spark, output_dir, f"{sibling_prefix}-earlier")
    files.rename(spark, f"{sibling_prefix}-draft", output_dir)

"""File formats with read and write options that round-trip values losslessly."""

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class FileFormat:
    """A Spark data source with matching options for writing and reading."""

    name: str
    write_options: dict = field(default_factory=dict)
    read_options: dict = field(default_factory=dict)

    def read(
        self, spark: SparkSession, paths: list[str], schema: StructType | str
    ) -> DataFrame:
        """Read files or folders with an explicit schema."""
        return (
            spark.read.format(self.name)
            .options(**self.read_options)
            .schema(schema)
            .load(paths)
        )

    def writer(self, df: DataFrame) -> DataFrameWriter:
        """Return a writer for `df` configured with this format and its write options."""
        return df.write.format(self.name).options(**self.write_options)


def csv_format(header: bool = False, line_sep: str = "\n") -> FileFormat:
    """Build a CSV format that escapes quotes by doubling them.

    An empty field is read as null, and "" as an empty string. A malformed record fails the read.
    Multiline values make files non-splittable, so a large table should be delivered as many files.
    """
    common_options = {
        "header": header,
        "escape": '"',
        "lineSep": line_sep,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    }
    return FileFormat(
        "csv",
        write_options=common_options
        | {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"},
        # Spark reads "" as null unless nullValue is overridden. The sentinel uses two Unicode
        # noncharacters, which should not occur in real text. An empty field is still read as null.
        read_options=common_options
        | {"multiLine": True, "mode": "FAILFAST", "nullValue": "\uffff\ufffe"},
    )


PARQUET = FileFormat("parquet")
TEXT = FileFormat("text")
CSV = csv_format()
CSV_WITH_HEADER = csv_format(header=True)

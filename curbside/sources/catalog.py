"""Read source tables, create staging views and look up tables by name."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import quoted
from curbside.sources.schemas import SCHEMAS

STAGING_VIEWS = {
    "country": "raw_pos_country",
    "franchise": "raw_pos_franchise",
    "pos_location": "raw_pos_location",
    "menu": "raw_pos_menu",
    "truck": "raw_pos_truck",
    "order_header": "raw_pos_order_header",
    "order_detail": "raw_pos_order_detail",
    "customer_loyalty": "raw_customer_customer_loyalty",
}
# No mart reads the country table, so it is only loaded and staged when explicitly requested.
POS_SOURCES = tuple(source for source in STAGING_VIEWS if source != "country")


def source_path(data_dir: str, name: str) -> str:
    """Return the path to a source table's Parquet file or directory."""
    return f"{data_dir}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(source_path(data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with no declared schema, inferring the schema from its files."""
    return spark.read.parquet(source_path(data_dir, name))


def staging_view(spark: SparkSession, data_dir: str, source: str) -> DataFrame:
    """Register an unmodified source as a temp view for models and ad-hoc SQL, and return it."""
    read_source(spark, data_dir, source).createOrReplaceTempView(STAGING_VIEWS[source])
    return spark.table(STAGING_VIEWS[source])


def relations_by_pattern(
    spark: SparkSession,
    table_pattern: str,
    exclude: str = "",
    schema_pattern: str | None = None,
) -> dict[str, DataFrame]:
    """Return tables and views whose names match a case-insensitive LIKE pattern but not `exclude`.

    Without `schema_pattern`, searches the current schema and temp views and returns unqualified
    names. Otherwise, searches the matching schemas and returns `schema.table` names.
    """
    table_name = F.col("tableName")
    is_match = table_name.ilike(table_pattern) & ~table_name.ilike(exclude)
    if schema_pattern is None:
        matches = [
            (row.tableName,)
            for row in spark.sql("SHOW TABLES").where(is_match).collect()
        ]
    else:
        schemas_df = spark.sql("SHOW SCHEMAS").where(
            F.col("namespace").ilike(schema_pattern)
        )
        matches = [
            (schema, row.tableName)
            for (schema,) in schemas_df.collect()
            for row in spark.sql(f"SHOW TABLES IN {quoted(schema)}")
            .where(is_match)
            .collect()
            if not row.isTemporary
        ]
    return {
        ".".join(parts).lower(): spark.table(".".join(map(quoted, parts)))
        for parts in sorted(matches)
    }


def relations_by_prefix(
    spark: SparkSession,
    prefix: str,
    exclude: str = "",
    schema_pattern: str | None = None,
) -> dict[str, DataFrame]:
    """Return tables and views whose names start with `prefix`."""
    return relations_by_pattern(spark, f"{prefix}%", exclude, schema_pattern)

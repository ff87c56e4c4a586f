"""Jobs that clean and reshape member profiles."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from curbside.functions.columns import named
from curbside.functions.keys import generate_surrogate_key
from curbside.functions.localized import (
    day_name_localized,
    language_code,
    month_name_localized,
)
from curbside.operators.dedupe import deduplicate
from curbside.operators.reshape import columns_except, nullcheck, star, unpivot
from curbside.sources.catalog import read_source

CONTACT_COLUMNS = ("first_name", "last_name", "e_mail", "phone_number")


def deduplicate_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep each member's latest profile by sign-up date, breaking ties on the other columns."""
    members_df = read_source(spark, data_dir, "customer_loyalty")
    tie_breakers = map(
        F.asc_nulls_last, columns_except(members_df, ["customer_id", "sign_up_date"])
    )
    return deduplicate(
        members_df, ["customer_id"], [F.desc_nulls_last("sign_up_date"), *tie_breakers]
    )


def keyed_customer_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a member export with a surrogate key, excluding contact details and birthdays."""
    members_df = nullcheck(read_source(spark, data_dir, "customer_loyalty"))
    surrogate_key = generate_surrogate_key(
        ["customer_id", "e_mail", "sign_up_date"], null_as=""
    )
    export_columns = star(
        members_df, [*CONTACT_COLUMNS, "birthday_date"], prefix="cust_"
    )
    return members_df.select(surrogate_key.alias("profile_key"), *export_columns)


def unpivot_customer_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpivot member attributes into name/value rows, excluding contact details."""
    members_df = read_source(spark, data_dir, "customer_loyalty")
    return unpivot(
        members_df, ["customer_id"], CONTACT_COLUMNS, value_name="field_value"
    )


def localized_sign_up_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's sign-up weekday and month names in their preferred language."""
    language = named("language_code")
    return (
        read_source(spark, data_dir, "customer_loyalty")
        .withColumn("language_code", language_code("preferred_language"))
        .select(
            "customer_id",
            "sign_up_date",
            language,
            day_name_localized("sign_up_date", language).alias("day_name"),
            month_name_localized("sign_up_date", language).alias("month_name"),
        )
    )

"""URL parsing by literal string matching, which tolerates missing schemes and malformed URLs."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbside.functions.columns import ColumnLike, as_column

WEB_SCHEMES = ("http://", "https://")
APP_SCHEME = "android-app://"


def get_url_host(url: ColumnLike) -> Column:
    """Extract the host, including the port if present."""
    schemeless_url = _remove_substrings(as_column(url), *WEB_SCHEMES, APP_SCHEME)
    return F.substring_index(F.substring_index(schemeless_url, "/", 1), "?", 1)


def get_url_path(url: ColumnLike) -> Column:
    """Extract the path between the first slash and the query string, without stripping '#fragment'.

    If there is no slash, the path is empty when a query string is present. Otherwise, everything
    after the scheme is treated as the path.
    """
    schemeless_url = _remove_substrings(as_column(url), *WEB_SCHEMES)
    slash_pos = F.instr(schemeless_url, "/")
    path = F.substring_index(F.substr(schemeless_url, slash_pos + 1), "?", 1)
    return F.when((slash_pos == 0) & schemeless_url.contains("?"), "").otherwise(path)


def get_url_parameter(url: ColumnLike, name: str) -> Column:
    """Extract the value between the first 'name=' and the next '&', or null if missing or empty.

    The name also matches as a suffix of a longer parameter name: 'id' matches 'uid='.
    """
    after_name = F.split_part(as_column(url), F.lit(f"{name}="), F.lit(2))
    return F.nullif(F.substring_index(after_name, "&", 1), F.lit(""))


def _remove_substrings(text: Column, *substrings: str) -> Column:
    for substring in substrings:
        text = F.replace(text, F.lit(substring))
    return text

"""Quality check of URL load requests in a source manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def url_patterns(host: str = "github.com") -> list[tuple[str, str]]:
    """The four accepted URL shapes, in the order they are tried (first match wins)."""
    h = host.replace(".", r"\.")
    return [
        ("https", rf"(?i)^https?://(.+\.)?{h}/[^/]+/[^/]+\.git$"),
        ("ssh", r"^(git@|ssh://git@)([a-zA-Z0-9-]+\.)+[a-zA-Z]{2,}(:[0-9]+)?(:|/)[^/]+/[^/]+\.git$"),
        ("scp", r"^[a-zA-Z0-9_-]+@([a-zA-Z0-9-]+\.)+[a-zA-Z]{2,}:.+\.git$"),
        ("file", r"^(file://)?/.+\.git$"),
    ]


def validate_sources(manifest: DataFrame, host: str = "github.com") -> DataFrame:
    """Classify each mode-1 request's URL, name the error and derive the repository name.

    error: ``invalid_value`` (NULL or empty), ``invalid_extension`` (no
    ``.git`` ending), ``invalid_format`` (no shape matches) or NULL.
    """
    url = F.col("repo_url")
    kind = None
    for name, pattern in url_patterns(host):
        cond = url.rlike(pattern)
        kind = F.when(cond, F.lit(name)) if kind is None else kind.when(cond, F.lit(name))
    error = (
        F.when(url.isNull() | (url == ""), F.lit("invalid_value"))
        .when(~url.endswith(".git"), F.lit("invalid_extension"))
        .when(kind.isNull(), F.lit("invalid_format"))
    )
    name = F.regexp_extract(url, r"/([^/]*)\.git$", 1)
    return (
        manifest.where(F.col("mode") == 1)
        .withColumn("error", error)
        .select(
            "entry_id",
            "repo_url",
            F.when(F.col("error").isNull(), kind).alias("url_kind"),
            "error",
            F.when(F.col("error").isNull() & url.contains("/"), name).alias("repo"),
        )
    )

"""Declared schemas of the stored history tables and of the raw load inputs.

Every reader passes one of these to ``spark.read.schema`` so nothing is ever
inferred from the data.
"""

from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REPO_PATH = _struct(("id", LongType()), ("repo", StringType()), ("path", StringType()))

COMMITS = _struct(
    ("commit", StringType()),
    ("parent_commit", StringType()),
    ("author", StringType()),
    ("date", StringType()),
    ("message", StringType()),
    ("repo", StringType()),
    ("repo_id", LongType()),
)

CHANGES = _struct(
    ("commit", StringType()),
    ("src_file", StringType()),
    ("dst_file", StringType()),
    ("start_del", IntegerType()),
    ("count_del", IntegerType()),
    ("start_add", IntegerType()),
    ("count_add", IntegerType()),
    ("src", StringType()),
    ("is_add", BooleanType()),
    ("repo", StringType()),
    ("repo_id", LongType()),
    ("hunk_no", IntegerType()),
)

COMMIT_LOG_LINES = _struct(("repo_path", StringType()), ("line", StringType()))

PATCH_RECORDS = _struct(("repo_path", StringType()), ("record", StringType()))

REPO_LISTINGS = _struct(
    ("owner", StringType()),
    ("fetched_at", TimestampType()),
    ("status", IntegerType()),
    ("body", StringType()),
)

SOURCE_MANIFEST = _struct(
    ("entry_id", LongType()),
    ("mode", IntegerType()),
    ("repo_url", StringType()),
    ("repo_local_dir", StringType()),
    ("clone_dir", StringType()),
    ("username", StringType()),
)

PROJECT_REQUESTS = _struct(
    ("request_id", LongType()),
    ("estimated_size", IntegerType()),
    ("priority", StringType()),
    ("project_type", StringType()),
    ("requested_at", TimestampType()),
)

REPO_HEADS = _struct(("repo_id", LongType()), ("branch", StringType()), ("commit", StringType()))

TABLES: dict[str, StructType] = {
    "repo_path": REPO_PATH,
    "git_commit_history": COMMITS,
    "git_diff": CHANGES,
    "commit_log_lines": COMMIT_LOG_LINES,
    "patch_records": PATCH_RECORDS,
    "repo_listings": REPO_LISTINGS,
    "source_manifest": SOURCE_MANIFEST,
    "project_requests": PROJECT_REQUESTS,
    "branch_history": COMMITS,
    "repo_heads": REPO_HEADS,
}

COMMIT_COLUMNS = [f.name for f in COMMITS.fields]
CHANGE_COLUMNS = [f.name for f in CHANGES.fields]

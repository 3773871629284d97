"""Listings, manifests and author-name variants on made-up rows."""

from __future__ import annotations

import datetime as dt

from repolens.operators.authors import author_name_variants
from repolens.sources.manifest import validate_sources
from repolens.sources.schemas import COMMITS, REPO_LISTINGS, SOURCE_MANIFEST


def test_manifest_url_checks(spark):
    rows = [
        (1, 1, "https://forge.example/ann/tool.git"),
        (2, 1, "HTTPS://API.FORGE.EXAMPLE/ann/tool.git"),
        (3, 1, "git@forge.example:ann/tool.git"),
        (4, 1, "ssh://git@forge.example:2222/ann/tool.git"),
        (5, 1, "deploy@build.example.org:repos/tool.git"),
        (6, 1, "file:///srv/git/tool.git"),
        (7, 1, "https://forge.example/ann/tool"),
        (8, 1, "https://other.example/ann/tool.git"),
        (9, 1, ""),
        (10, 1, None),
        (11, 1, "https://forge.example/ann/tool.GIT"),
        (12, 0, "https://forge.example/ann/tool.git"),
        (13, 1, "ops@host.example:tool.git"),
    ]
    df = spark.createDataFrame([(i, m, u, None, None, None) for i, m, u in rows], SOURCE_MANIFEST)
    got = {r["entry_id"]: (r["url_kind"], r["error"], r["repo"]) for r in validate_sources(df, "forge.example").collect()}
    assert got == {
        1: ("https", None, "tool"),
        2: ("https", None, "tool"),
        3: ("ssh", None, "tool"),
        4: ("ssh", None, "tool"),
        5: ("scp", None, "tool"),
        6: ("file", None, "tool"),
        7: (None, "invalid_extension", None),
        8: (None, "invalid_format", None),
        9: (None, "invalid_value", None),
        10: (None, "invalid_value", None),
        11: (None, "invalid_extension", None),
        13: ("scp", None, None),
    }


def test_author_name_variants(spark):
    # Made-up names: case, spacing, trailing blanks and decomposed Unicode.
    names = ["José Díaz", "josé díaz", "José  Díaz ", "Bob", "bob", "Cy"]
    rows = [(f"{i:040x}", "", n, "2024-01-01 10:00:00 +0000", "m", "r", 1) for i, n in enumerate(names)]
    got = {r["author"]: (r["canonical"], r["variants"]) for r in author_name_variants(spark.createDataFrame(rows, COMMITS)).collect()}
    assert got == {
        "José Díaz": ("josé díaz", 3),
        "josé díaz": ("josé díaz", 3),
        "José  Díaz ": ("josé díaz", 3),
        "Bob": ("bob", 2),
        "bob": ("bob", 2),
    }

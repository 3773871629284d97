"""Commit-log and patch parsing, on made-up export text and as a round trip on the tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from repolens.plans import jobs
from repolens.sources.tables import read_table

H1 = "1" * 40
H2 = "2" * 40
H3 = "3" * 40
H4 = "4" * 40

# Made-up patch log text. The deleted "-- note" and added "++x" lines look
# like file headers; the binary file has no hunk.
PATCH_C2 = f"""commit {H2}
Author: ann <ann@example.org>
Date:   Mon Jan 1 23:30:00 2024 -0800

    fix parser

diff --git a/q.sql b/q.sql
index f70dcd0..1a2ae25 100644
--- a/q.sql
+++ b/q.sql
@@ -2,2 +2 @@ one
-two
--- note
+x = n-1+2
@@ -4,0 +4 @@ four
+five
\\ No newline at end of file
"""

PATCH_C1 = f"""commit {H1}
Author: ann <ann@example.org>
Date:   Mon Jan 1 09:00:00 2024 +0300

    add logo

diff --git a/p.png b/p.png
new file mode 100644
index 0000000..bdc955b
Binary files /dev/null and b/p.png differ
"""

PATCH_EDGE = f"""commit {H3}
Merge: aaaaaaa bbbbbbb
Author: bo <bo@example.org>
Date:   Tue Jan 2 10:00:00 2024 +0000

    edge cases

diff --git a/old.txt b/old.txt
deleted file mode 100644
index 1111111..0000000
--- a/old.txt
+++ /dev/null
@@ -1,3 +0,0 @@
-one
-++ two
-three
diff --git "a/\\321\\204\\320\\260\\320\\271\\320\\273.py" "b/\\321\\204\\320\\260\\320\\271\\320\\273.py"
index 2222222..3333333 100644
--- "a/\\321\\204\\320\\260\\320\\271\\320\\273.py"
+++ "b/\\321\\204\\320\\260\\320\\271\\320\\273.py"
@@ -1 +1 @@
-+
++=<>
diff --git a/my file.md b/my file.md
index 4444444..5555555 100644
--- a/my file.md\t
+++ b/my file.md\t
@@ -0,0 +1,2 @@
+@@ not a header
+Ok
"""


def _records(spark, *texts):
    return spark.createDataFrame([("/src/demo", t) for t in texts], "repo_path string, record string")


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_parsed_exports_round_trip_to_stored_rows(spark, data_dir, table_set):
    """Commits present in both the patch export and the store parse to the stored change rows."""
    folder = f"{data_dir}/{table_set}"
    parsed = jobs.ingest_patch_changes(spark, folder).where("repo_id is not null").drop("repo_path")
    stored = read_table(spark, folder, "git_diff").distinct()
    both = parsed.select("repo_id", "commit").distinct().join(stored.select("repo_id", "commit").distinct(), ["repo_id", "commit"])
    p = parsed.join(both, ["repo_id", "commit"], "left_semi").select(stored.columns)
    s = stored.join(both, ["repo_id", "commit"], "left_semi").select(stored.columns)
    if table_set == "odd":
        # The odd set blanks some stored side texts; compare everything else.
        p, s = p.drop("src"), s.drop("src")
    assert both.count() > 0
    assert p.subtract(s).count() == 0 and s.subtract(p).count() == 0

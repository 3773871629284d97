"""DuckDB SQL stating what the reports in ``reports`` and ``jobs`` return.

Each constant states, independently of the Spark code, what one report
returns, over the stored tables registered as views under their own names
(``git_commit_history``, ``git_diff``, ``repo_path``, ...). The test suite
runs both and compares. Statements share a few common table expressions:

* ``c``  - distinct commits;  ``cd`` - distinct commits with a valid wall-clock ``day``
* ``d``  - distinct change rows;  ``m`` - distinct change rows joined to their commit's author
"""

from repolens.functions.taxonomy import TAXONOMIES

_C = "c AS (SELECT DISTINCT * FROM git_commit_history)"
_CD = (
    "cd AS (SELECT *, TRY_CAST(substr(date, 1, 10) AS DATE) AS day FROM c "
    "WHERE TRY_CAST(substr(date, 1, 10) AS DATE) IS NOT NULL)"
)
_D = "d AS (SELECT DISTINCT * FROM git_diff)"
_M = 'm AS (SELECT d.*, c.author FROM d JOIN c ON d.repo_id = c.repo_id AND d."commit" = c."commit")'
_REAL = "dst_file IS NOT NULL AND dst_file <> '/dev/null'"
_EXT = r"lower(regexp_extract(dst_file, '\.([\p{L}\p{N}]+)$', 1))"
_HOUR = "TRY_CAST(substr(date, 12, 2) AS INTEGER)"
_WEEKDAY_NAME = "['Monday','Tuesday','Wednesday','Thursday','Friday','Saturday','Sunday'][{wd} + 1]"
_LIST_TIME = "substr({x}, 9, 2) || '.' || substr({x}, 6, 2) || '.' || substr({x}, 1, 4) || ' ' || substr({x}, 12, 5)"


def _label(ext: str, taxonomy: str) -> str:
    mapping, unmatched = TAXONOMIES[taxonomy]
    whens = " ".join(
        f"WHEN {ext} IN ({', '.join(repr(e) for e in exts)}) THEN '{name}'" for name, exts in mapping.items()
    )
    other = "NULL" if unmatched is None else f"'{unmatched}'"
    return f"(CASE {whens} ELSE {other} END)"


def _with(*ctes: str) -> str:
    return "WITH " + ",\n".join(ctes) + "\n"


def _scaled(x: str, over: str = "") -> str:
    lo, hi = f"min({x}) OVER ({over})", f"max({x}) OVER ({over})"
    return f"(CASE WHEN {x} IS NULL THEN NULL WHEN {hi} = {lo} THEN 0.5 ELSE ({x} - {lo})::DOUBLE / ({hi} - {lo}) END)"


AUTHOR_SUMMARY_SQL = _with(_C) + f"""
SELECT author, count(*) AS commits,
       {_LIST_TIME.format(x='min(date)')} AS first_commit,
       {_LIST_TIME.format(x='max(date)')} AS last_commit
FROM c WHERE author IS NOT NULL GROUP BY author"""

ACTIVITY_BOUNDS_BY_AUTHOR_SQL = _with(_C, _CD) + """
SELECT author, min(day) AS min_date, max(day) AS max_date FROM cd WHERE author IS NOT NULL GROUP BY author"""

ACTIVITY_BOUNDS_BY_REPO_SQL = _with(_C, _CD) + """
SELECT repo_id, min(day) AS min_date, max(day) AS max_date FROM cd GROUP BY repo_id"""

AUTHOR_TOTALS_SQL = _with(_C) + """
SELECT author, count(*) AS total_commits, count(DISTINCT repo_id) AS repo_count
FROM c WHERE author IS NOT NULL GROUP BY author"""

AVG_COMMITS_PER_ACTIVE_DAY_SQL = _with(_C, _CD) + """
SELECT author, round_even(count(*) / count(DISTINCT day), 1) AS avg_commits
FROM cd WHERE author IS NOT NULL GROUP BY author"""

_WORDS = r"""w AS (SELECT author, unnest(regexp_split_to_array(lower(coalesce(message, '')), '[^\p{L}\p{N}_]+')) AS word
       FROM c WHERE author IS NOT NULL),
wn AS (SELECT author, word, count(*) AS n FROM w WHERE word <> '' GROUP BY author, word),
top_word AS (SELECT author, word, n FROM (
       SELECT *, row_number() OVER (PARTITION BY author ORDER BY n DESC, word) AS rn FROM wn) WHERE rn = 1)"""

MOST_COMMON_WORD_SQL = _with(_C, _WORDS) + "SELECT author, word, n FROM top_word"

_WEEKDAY = f"""wdn AS (SELECT author, isodow(day) - 1 AS weekday, count(*) AS n FROM cd WHERE author IS NOT NULL GROUP BY ALL),
top_weekday AS (SELECT author, weekday, {_WEEKDAY_NAME.format(wd='weekday')} AS weekday_name, n FROM (
       SELECT *, row_number() OVER (PARTITION BY author ORDER BY n DESC, weekday) AS rn FROM wdn) WHERE rn = 1)"""

MOST_ACTIVE_WEEKDAY_SQL = _with(_C, _CD, _WEEKDAY) + "SELECT author, weekday, weekday_name, n FROM top_weekday"

ACTIVITY_HEATMAP_SQL = _with(_C, _CD) + f"""
, h AS (SELECT author, isodow(day) - 1 AS weekday, {_HOUR} AS hour FROM cd WHERE author IS NOT NULL),
hours AS (SELECT DISTINCT author, hour FROM h),
grid AS (SELECT author, hour, w.weekday FROM hours, (SELECT range AS weekday FROM range(7)) w),
cnt AS (SELECT author, weekday, hour, count(*) AS n FROM h GROUP BY ALL)
SELECT g.author, g.weekday::INTEGER AS weekday, {_WEEKDAY_NAME.format(wd='g.weekday')} AS weekday_name, g.hour,
       coalesce(cnt.n, 0) AS commits
FROM grid g LEFT JOIN cnt ON g.author = cnt.author AND g.weekday = cnt.weekday AND g.hour = cnt.hour"""

ACTIVE_HOURS_SQL = _with(_C, _CD) + f"""
SELECT author, {_HOUR} AS hour, CAST({_HOUR} AS VARCHAR) || ':00' AS hour_label, count(*) AS commits
FROM cd WHERE author IS NOT NULL GROUP BY ALL"""

COMMITS_BY_REPO_SQL = _with(_C) + """
SELECT author, repo_id, min(repo) AS repo, count(*) AS commits FROM c WHERE author IS NOT NULL GROUP BY author, repo_id"""

LANGUAGE_SHARE_SQL = _with(_C, _D, _M) + f"""
, f AS (SELECT DISTINCT author, dst_file FROM m WHERE author IS NOT NULL AND {_REAL}),
l AS (SELECT author, {_label(_EXT, 'c')} AS language FROM f),
n AS (SELECT author, language, count(*) AS count FROM l WHERE language IS NOT NULL GROUP BY ALL)
SELECT author, language, count, 100.0::DOUBLE * count / sum(count) OVER (PARTITION BY author) AS percent FROM n"""

FILES_PER_REPO_SQL = _with(_C, _D, _M) + f"""
SELECT author, repo, count(DISTINCT dst_file) AS files FROM m
WHERE author IS NOT NULL AND {_REAL} GROUP BY author, repo"""

AUTHOR_PROFILE_SQL = _with(_C, _CD, _WORDS, _WEEKDAY) + """
, t AS (SELECT author, count(*) AS total_commits, count(DISTINCT repo_id) AS repo_count FROM c
       WHERE author IS NOT NULL GROUP BY author),
a AS (SELECT author, round_even(count(*) / count(DISTINCT day), 1) AS avg_commits FROM cd
       WHERE author IS NOT NULL GROUP BY author)
SELECT t.author, t.total_commits, t.repo_count, a.avg_commits, top_word.word AS top_word,
       top_weekday.weekday, top_weekday.weekday_name
FROM t LEFT JOIN a USING (author) LEFT JOIN top_word USING (author) LEFT JOIN top_weekday USING (author)"""

AUTHOR_NAME_VARIANTS_SQL = _with(_C) + r"""
, n AS (SELECT author, count(*) AS commits,
              trim(regexp_replace(lower(nfc_normalize(author)), '\s+', ' ', 'g')) AS canonical
       FROM c WHERE author IS NOT NULL GROUP BY author),
g AS (SELECT canonical, count(*) AS variants FROM n GROUP BY canonical HAVING count(*) >= 2)
SELECT n.author, n.canonical, g.variants, n.commits FROM n JOIN g USING (canonical)"""

FILTER_DATE_RANGE_SQL = _with(_C, _CD) + """
SELECT "commit", parent_commit, author, date, message, repo, repo_id FROM cd
WHERE day BETWEEN DATE '2020-03-01' AND DATE '2020-03-31'"""

SCOPE_COMMITS_SQL = _with(_C, _CD) + """
SELECT "commit", parent_commit, author, date, message, repo, repo_id FROM cd
WHERE repo_id = 1 AND author IN ('tidy-bot') AND day BETWEEN DATE '2021-01-01' AND DATE '2021-12-31'"""

CHANGES_FOR_COMMITS_SQL = _with(_C, _CD, _D) + """
SELECT d.* FROM d WHERE EXISTS (SELECT 1 FROM cd WHERE cd.repo_id = d.repo_id AND cd."commit" = d."commit"
                                AND cd.day BETWEEN DATE '2020-03-01' AND DATE '2020-03-31')"""

ATTRIBUTE_CHANGES_SQL = _with(_C, _D, _M) + "SELECT * FROM m"

CLASSIFY_FILES_SQL = f"""
WITH f AS (SELECT DISTINCT dst_file, {_EXT} AS ext FROM git_diff WHERE {_REAL})
SELECT dst_file, ext, {_label('ext', 'a')} AS label_a, {_label('ext', 'b')} AS label_b,
       {_label('ext', 'c')} AS label_c, {_label('ext', 'd')} AS label_d FROM f"""

TOP_AUTHORS_PER_REPO_SQL = _with(_C) + """
, n AS (SELECT repo_id, author, count(*) AS commits FROM c WHERE author IS NOT NULL GROUP BY ALL)
SELECT repo_id, rank::INTEGER AS rank, author, commits FROM (
  SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY commits DESC, author) AS rank FROM n) WHERE rank <= 10"""

CHANGE_TOTALS_SQL = _with(_C, _D, _M) + """
SELECT repo_id, author, sum(count_add)::BIGINT AS lines_added, sum(count_del)::BIGINT AS lines_deleted
FROM m WHERE author IS NOT NULL GROUP BY repo_id, author"""

CONTRIBUTION_BY_CATEGORY_SQL = _with(_C, _D) + f"""
, f AS (SELECT repo_id, "commit", {_label(_EXT, 'd')} AS category FROM (
       SELECT *, row_number() OVER (PARTITION BY repo_id, "commit" ORDER BY hunk_no, dst_file) AS rn FROM d) WHERE rn = 1)
SELECT c.repo_id, c.author, f.category, count(*) AS commits
FROM c LEFT JOIN f ON c.repo_id = f.repo_id AND c."commit" = f."commit"
WHERE c.author IS NOT NULL GROUP BY ALL"""

FILE_HOTSPOTS_SQL = _with(_C, _CD, _D) + f"""
SELECT d.repo_id, d.dst_file, date_trunc('quarter', cd.day)::DATE AS quarter,
       sum(d.count_add + d.count_del)::BIGINT AS lines_changed, count(DISTINCT d."commit") AS commits,
       count(DISTINCT cd.author) AS authors
FROM d JOIN cd ON d.repo_id = cd.repo_id AND d."commit" = cd."commit"
WHERE d.dst_file IS NOT NULL AND d.dst_file <> '/dev/null'
GROUP BY ALL"""

AUTHOR_TENURE_SQL = _with(_C, _CD) + """
, a AS (SELECT repo_id, author, min(day) AS first_day, max(day) AS last_day, count(DISTINCT day) AS active_days,
              count(*) AS commits FROM cd WHERE author IS NOT NULL GROUP BY ALL),
r AS (SELECT repo_id, max(day) AS repo_last FROM cd GROUP BY repo_id)
SELECT a.repo_id, a.author, a.first_day, a.last_day, a.active_days, a.commits,
       (r.repo_last - a.last_day)::INTEGER AS days_idle
FROM a JOIN r USING (repo_id)"""

BUS_FACTOR_SQL = _with(_C, _D, _M) + """
, a AS (SELECT repo_id, author, sum(count_add + count_del) AS lines FROM m WHERE author IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY lines DESC, author) AS rk,
             sum(lines) OVER (PARTITION BY repo_id ORDER BY lines DESC, author ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             sum(lines) OVER (PARTITION BY repo_id) AS total FROM a)
SELECT repo_id, count(*) AS authors, max(total)::BIGINT AS lines_changed,
       min(CASE WHEN cum >= 0.5 * total THEN rk END)::INTEGER AS bus_factor
FROM r WHERE total > 0 GROUP BY repo_id"""

PARTICIPATION_HISTORY_SQL = _with(_C, _CD) + """
SELECT repo_id, day, author, count(*) AS commits FROM cd WHERE author IS NOT NULL GROUP BY ALL"""

FILE_COMMIT_COUNTS_SQL = f"""
SELECT repo_id, dst_file, count(DISTINCT "commit") AS commits FROM git_diff WHERE {_REAL} GROUP BY ALL"""

REPO_SUMMARY_SQL = _with(_C, _D) + f"""
, b AS (SELECT repo_id, min(repo) AS repo, count(*) AS commits, count(DISTINCT author) AS authors,
              min(TRY_CAST(substr(date, 1, 10) AS DATE)) AS min_date, max(TRY_CAST(substr(date, 1, 10) AS DATE)) AS max_date
       FROM c GROUP BY repo_id),
l AS (SELECT d.repo_id, sum(count_add) AS a, sum(count_del) AS x,
             count(DISTINCT CASE WHEN {_REAL} THEN dst_file END) AS files
      FROM d JOIN c ON d.repo_id = c.repo_id AND d."commit" = c."commit" GROUP BY d.repo_id)
SELECT b.repo_id, b.repo, b.commits, b.authors, b.min_date, b.max_date, coalesce(l.a, 0)::BIGINT AS lines_added,
       coalesce(l.x, 0)::BIGINT AS lines_deleted, coalesce(l.files, 0)::BIGINT AS files
FROM b LEFT JOIN l USING (repo_id)"""

_DAILY = """n AS (SELECT day, count(*) AS commit_count FROM cd GROUP BY day),
s AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM n),
daily AS (SELECT s.day, coalesce(n.commit_count, 0) AS commit_count FROM s LEFT JOIN n USING (day))"""

_DAILY_BY_REPO = """rn AS (SELECT repo_id, day, count(*) AS commit_count FROM cd GROUP BY ALL),
rs AS (SELECT repo_id, unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM rn GROUP BY repo_id),
rdaily AS (SELECT rs.repo_id, rs.day, coalesce(rn.commit_count, 0) AS commit_count FROM rs LEFT JOIN rn USING (repo_id, day))"""

DAILY_COMMITS_SQL = _with(_C, _CD, _DAILY) + "SELECT day, commit_count FROM daily"

DAILY_COMMITS_BY_REPO_SQL = _with(_C, _CD, _DAILY_BY_REPO) + "SELECT repo_id, day, commit_count FROM rdaily"


def _ma(k: int, part: str) -> str:
    frame = f"OVER ({part} ORDER BY day ROWS BETWEEN {k - 1} PRECEDING AND CURRENT ROW)"
    return f"CASE WHEN count(*) {frame} = {k} THEN avg(commit_count) {frame} END AS ma_{k}"


COMMIT_MOVING_AVERAGES_SQL = _with(_C, _CD, _DAILY) + f"SELECT day, commit_count, {_ma(7, '')}, {_ma(30, '')} FROM daily"

REPO_MOVING_AVERAGES_SQL = _with(_C, _CD, _DAILY_BY_REPO) + (
    f"SELECT repo_id, day, commit_count, {_ma(7, 'PARTITION BY repo_id')}, {_ma(30, 'PARTITION BY repo_id')} FROM rdaily"
)

_PRODUCTIVITY = f"""pc AS (SELECT author, count(*) AS total_commits, min(day) AS first_commit, max(day) AS last_commit,
              count(DISTINCT day) AS active_days FROM cd WHERE author IS NOT NULL GROUP BY author),
ch AS (SELECT d.*, cd.author FROM d JOIN cd ON d.repo_id = cd.repo_id AND d."commit" = cd."commit" WHERE cd.author IS NOT NULL),
cf AS (SELECT author, count(DISTINCT CASE WHEN {_REAL} THEN dst_file END) AS files_changed FROM ch GROUP BY author),
{{lines}},
prod AS (SELECT pc.author, total_commits, first_commit, last_commit,
               (last_commit - first_commit + 1)::INTEGER AS activity_duration, active_days,
               total_commits / active_days AS avg_daily_commits,
               active_days / (last_commit - first_commit + 1) AS activity_frequency,
               files_changed, lines_added, lines_deleted, lines_added - lines_deleted AS net_contribution,
               (lines_added + lines_deleted) / total_commits AS avg_commit_size,
               (lines_added - lines_deleted) / active_days AS contribution_per_day
        FROM pc LEFT JOIN (cf JOIN cl USING (author)) USING (author))"""

_PER_SIDE_LINES = "cl AS (SELECT author, sum(count_add)::BIGINT AS lines_added, sum(count_del)::BIGINT AS lines_deleted FROM ch GROUP BY author)"
_PER_HUNK_LINES = """cl AS (SELECT author, sum(a)::BIGINT AS lines_added, sum(x)::BIGINT AS lines_deleted FROM (
       SELECT author, repo_id, "commit", hunk_no, max(count_add) AS a, max(count_del) AS x FROM ch GROUP BY ALL) GROUP BY author)"""

_PROD = _PRODUCTIVITY.format(lines=_PER_SIDE_LINES)

DEVELOPER_PRODUCTIVITY_SQL = _with(_C, _CD, _D, _PROD) + "SELECT * FROM prod"

DEVELOPER_PRODUCTIVITY_PER_HUNK_SQL = _with(_C, _CD, _D, _PRODUCTIVITY.format(lines=_PER_HUNK_LINES)) + "SELECT * FROM prod"

DEVELOPER_REGULARITY_SQL = _with(_C, _CD) + """
SELECT author, min(day) AS first_commit, max(day) AS last_commit, (max(day) - min(day) + 1)::INTEGER AS active_period,
       count(DISTINCT day) AS active_days, count(DISTINCT day) / (max(day) - min(day) + 1) AS regularity,
       0.5::DOUBLE AS recency_score
FROM cd WHERE author IS NOT NULL GROUP BY author"""

_ZERO = """z AS (SELECT author, total_commits, activity_duration, avg_daily_commits, activity_frequency, last_commit,
              coalesce(lines_added, 0) + coalesce(lines_deleted, 0) AS lines,
              coalesce(contribution_per_day, 0) AS cpd FROM prod)"""

TOP_DEVELOPERS_SQL = _with(_C, _CD, _D, _PROD, _ZERO) + f"""
, s AS (SELECT author,
               0.4 * ln(total_commits + 1) + 0.3 * {_scaled('activity_duration')} + 0.3 * {_scaled('lines')} AS experience,
               10 * (0.6 * {_scaled('avg_daily_commits')} + 0.2 * {_scaled('cpd')} + 0.2 * {_scaled('activity_frequency')}) AS activity,
               {_scaled("(last_commit - DATE '1970-01-01')")} AS recency FROM z)
SELECT row_number() OVER (ORDER BY dev_score DESC, author)::INTEGER AS rank, author, dev_score, experience, activity, recency
FROM (SELECT *, 0.4 * experience + 0.4 * activity + 0.2 * recency AS dev_score FROM s)
ORDER BY dev_score DESC, author LIMIT 5"""

SCALE_AUTHOR_METRICS_SQL = _with(_C, _D, _M) + f"""
, t AS (SELECT author, count(*) AS total_commits FROM c WHERE author IS NOT NULL GROUP BY author),
l AS (SELECT author, sum(count_add + count_del)::BIGINT AS lines_changed FROM m WHERE author IS NOT NULL GROUP BY author),
b AS (SELECT t.author, t.total_commits, l.lines_changed FROM t LEFT JOIN l USING (author))
SELECT author, total_commits, lines_changed, {_scaled('total_commits')} AS scaled_commits,
       {_scaled('lines_changed')} AS scaled_lines FROM b"""

_USAGE = f"""lu AS (SELECT author, language, count(DISTINCT "commit") AS commits, sum(count_add + count_del)::BIGINT AS lines
       FROM (SELECT *, {_label(_EXT, 'b')} AS language FROM m) WHERE language IS NOT NULL AND author IS NOT NULL
       GROUP BY author, language),
ls AS (SELECT author, language, commits, lines,
              0.7 * {_scaled('commits', 'PARTITION BY language')} + 0.3 * {_scaled('lines', 'PARTITION BY language')} AS score
       FROM lu)"""

_AUTHOR_LANGS = """al AS (SELECT author, arg_min(language, (-score, language)) AS primary_language, max(score) AS primary_language_score,
              string_agg(language, ', ' ORDER BY language) FILTER (WHERE score > 0.3) AS languages
       FROM ls GROUP BY author)"""

LANGUAGE_USAGE_SQL = _with(_C, _D, _M, _USAGE) + "SELECT author, language, commits, lines FROM lu"

LANGUAGE_SCORES_SQL = _with(_C, _D, _M, _USAGE) + """
SELECT author, language, commits, lines, score FROM ls
WHERE language IN ('Python', 'R', 'Java', 'C/C++', 'Go', 'Ruby', 'PHP', 'SQL')"""

AUTHOR_LANGUAGES_SQL = _with(_C, _D, _M, _USAGE, _AUTHOR_LANGS) + "SELECT * FROM al"

LANGUAGE_EXPERTS_SQL = _with(_C, _D, _M, _USAGE) + """
, r AS (SELECT *, rank() OVER (PARTITION BY language ORDER BY score DESC) AS rk FROM ls WHERE score > 0.7)
SELECT language, string_agg(author, ', ' ORDER BY score DESC, author) AS top_experts FROM r WHERE rk <= 3 GROUP BY language"""

DEVELOPER_EXPERTISE_SQL = _with(_C, _D, _M) + f"""
, lu AS (SELECT author, language, count(DISTINCT "commit") AS commits, sum(count_add + count_del)::BIGINT AS lines
       FROM (SELECT *, {_label(_EXT, 'a')} AS language FROM m) WHERE author IS NOT NULL GROUP BY author, language),
s AS (SELECT *, 0.6 * {_scaled('commits', 'PARTITION BY language')} + 0.4 * {_scaled('lines', 'PARTITION BY language')} AS score FROM lu)
SELECT author, max(score) AS expertise_score, list(language ORDER BY score DESC, language) AS languages,
       arg_min(language, (-commits, language)) AS primary_language
FROM s GROUP BY author"""

_FEATURES = f"""reg AS (SELECT author, count(DISTINCT day) / (max(day) - min(day) + 1) AS regularity FROM cd
       WHERE author IS NOT NULL GROUP BY author),
feat AS (SELECT prod.author, total_commits, activity_duration, avg_daily_commits, lines_added, lines_deleted,
                al.primary_language, al.languages, reg.regularity, avg_commit_size, contribution_per_day, last_commit
         FROM prod LEFT JOIN al USING (author) LEFT JOIN reg USING (author)),
tf AS (SELECT author, total_commits, activity_duration, avg_daily_commits, lines_added, lines_deleted, primary_language,
              languages, regularity, 0.4 * ln(total_commits + 1) + 0.3 AS experience_score,
              4 + 2 * regularity AS activity_score, 0.5::DOUBLE AS recency_score, avg_commit_size FROM feat)"""

_TEAM = _with(_C, _CD, _D, _M, _PROD, _USAGE, _AUTHOR_LANGS, _FEATURES)

TEAM_FEATURES_SQL = _TEAM + """
SELECT author, total_commits, activity_duration, avg_daily_commits, lines_added, lines_deleted, primary_language,
       languages, regularity, experience_score, activity_score, recency_score FROM tf"""

TEAM_FEATURES_GLOBAL_SQL = _TEAM + f"""
, z AS (SELECT *, coalesce(lines_added, 0) + coalesce(lines_deleted, 0) AS lines, coalesce(contribution_per_day, 0) AS cpd
       FROM feat)
SELECT author, total_commits, activity_duration, avg_daily_commits, lines_added, lines_deleted, primary_language,
       languages, regularity,
       0.4 * ln(total_commits + 1) + 0.3 * {_scaled('activity_duration')} + 0.3 * {_scaled('lines')} AS experience_score,
       10 * (0.6 * {_scaled('avg_daily_commits')} + 0.2 * {_scaled('cpd')} + 0.2 * regularity) AS activity_score,
       {_scaled("(last_commit - DATE '1970-01-01')")} AS recency_score
FROM z"""

SCORE_TEAM_SQL = _TEAM + """
SELECT row_number() OVER (ORDER BY total_score DESC, author)::INTEGER AS rank, author, primary_language, total_score
FROM (SELECT *, 0.3 * experience_score + 0.2 * activity_score + 5 * regularity AS total_score FROM tf)"""

FULLSTACK_TEAM_SQL = _TEAM + """
, s AS (SELECT *, 0.4 * experience_score + 0.4 * activity_score + 0.2 * recency_score AS total_score FROM tf),
b AS (SELECT author, 'backend' AS role FROM s
      WHERE primary_language IN ('Python', 'R', 'Java', 'C/C++', 'Go', 'Ruby', 'PHP', 'SQL')
      ORDER BY total_score DESC, author LIMIT 1),
f AS (SELECT author, 'frontend' AS role FROM s WHERE primary_language IN ('JavaScript/TypeScript', 'HTML', 'CSS')
      ORDER BY total_score DESC, author LIMIT 1),
o AS (SELECT author, 'other' AS role FROM s WHERE author NOT IN (SELECT author FROM b UNION ALL SELECT author FROM f)
      ORDER BY total_score DESC, author LIMIT 3),
t AS (SELECT * FROM b UNION ALL SELECT * FROM f UNION ALL SELECT * FROM o)
SELECT row_number() OVER (ORDER BY s.total_score DESC, s.author)::INTEGER AS rank, s.author, t.role, s.primary_language,
       s.total_score
FROM t JOIN s USING (author)"""

DEVELOPER_RATINGS_SQL = _TEAM + """
SELECT author, round(experience_score, 2) AS experience_score, round(activity_score, 2) AS activity_score,
       round(regularity, 2) AS regularity, primary_language, total_commits, round(avg_commit_size, 0) AS avg_commit_size,
       round(0.4 * experience_score + 0.4 * activity_score + 0.2 * recency_score, 2) AS total_score
FROM tf"""

_CONTRIB = f"fc AS (SELECT DISTINCT author, repo_id, dst_file FROM m WHERE author IS NOT NULL AND {_REAL})"
_EDGES = """e AS (SELECT a.author AS author_x, b.author AS author_y, count(*) AS weight
      FROM fc a JOIN fc b ON a.repo_id = b.repo_id AND a.dst_file = b.dst_file AND a.author <> b.author GROUP BY ALL)"""
_NODES = """nodes AS (SELECT (row_number() OVER (ORDER BY name) - 1)::INTEGER AS id, name,
              coalesce(v.value, 0) AS value, 1 AS "group"
       FROM (SELECT DISTINCT author_x AS name FROM e) n
       LEFT JOIN (SELECT author, count(*) AS value FROM c WHERE author IS NOT NULL GROUP BY author) v ON v.author = n.name)"""

FILE_CONTRIBUTIONS_SQL = _with(_C, _D, _M, _CONTRIB) + "SELECT author, repo_id, dst_file FROM fc"

COLLABORATION_EDGES_SQL = _with(_C, _D, _M, _CONTRIB, _EDGES) + "SELECT * FROM e"

COLLABORATION_NODES_SQL = _with(_C, _D, _M, _CONTRIB, _EDGES, _NODES) + "SELECT * FROM nodes"

COLLABORATION_LINKS_SQL = _with(_C, _D, _M, _CONTRIB, _EDGES, _NODES) + """
SELECT s.id AS source, t.id AS target, e.weight AS value
FROM e JOIN nodes s ON s.name = e.author_x JOIN nodes t ON t.name = e.author_y"""

ORPHAN_CHANGES_SQL = _with(_D) + """
SELECT repo_id, "commit", count(*) AS change_rows FROM d
WHERE NOT EXISTS (SELECT 1 FROM git_commit_history c WHERE c.repo_id = d.repo_id AND c."commit" = d."commit")
GROUP BY repo_id, "commit\""""

FORK_SHARED_COMMITS_SQL = """
SELECT "commit", count(DISTINCT repo_id) AS repo_count, list_sort(list(DISTINCT repo_id)) AS repo_ids
FROM git_commit_history WHERE repo_id IS NOT NULL GROUP BY "commit" HAVING count(DISTINCT repo_id) >= 2"""

MISSING_PARENT_COMMITS_SQL = _with(_C) + """
, p AS (SELECT DISTINCT repo_id, "commit", unnest(string_split(coalesce(parent_commit, ''), ' ')) AS parent FROM c)
SELECT repo_id, "commit", parent AS missing_parent FROM p
WHERE parent <> '' AND NOT EXISTS (SELECT 1 FROM c c2 WHERE c2.repo_id = p.repo_id AND c2."commit" = p.parent)"""

LOAD_CURSOR_SQL = _with(_C) + """
, t AS (SELECT *, try_strptime(date, '%Y-%m-%d %H:%M:%S %z') AS ts FROM c),
n AS (SELECT repo_id, count(*) AS commit_count FROM c GROUP BY repo_id),
best AS (SELECT repo_id, "commit", date FROM (
       SELECT *, row_number() OVER (PARTITION BY repo_id ORDER BY ts DESC, "commit") AS rn FROM t WHERE ts IS NOT NULL)
       WHERE rn = 1)
SELECT best.repo_id, best."commit", best.date, n.commit_count FROM best JOIN n USING (repo_id)"""

VALIDATE_SOURCES_SQL = r"""
WITH k AS (
  SELECT entry_id, repo_url,
    CASE WHEN regexp_matches(repo_url, '(?i)^https?://(.+\.)?forge\.example/[^/]+/[^/]+\.git$') THEN 'https'
         WHEN regexp_matches(repo_url, '^(git@|ssh://git@)([a-zA-Z0-9-]+\.)+[a-zA-Z]{2,}(:[0-9]+)?(:|/)[^/]+/[^/]+\.git$') THEN 'ssh'
         WHEN regexp_matches(repo_url, '^[a-zA-Z0-9_-]+@([a-zA-Z0-9-]+\.)+[a-zA-Z]{2,}:.+\.git$') THEN 'scp'
         WHEN regexp_matches(repo_url, '^(file://)?/.+\.git$') THEN 'file' END AS kind
  FROM source_manifest WHERE mode = 1),
e AS (SELECT *, CASE WHEN repo_url IS NULL OR repo_url = '' THEN 'invalid_value'
                     WHEN NOT suffix(repo_url, '.git') THEN 'invalid_extension'
                     WHEN kind IS NULL THEN 'invalid_format' END AS error FROM k)
SELECT entry_id, repo_url, CASE WHEN error IS NULL THEN kind END AS url_kind, error,
       CASE WHEN error IS NULL AND contains(repo_url, '/') THEN regexp_extract(repo_url, '/([^/]*)\.git$', 1) END AS repo
FROM e"""

_PARSED_LOG = r"""f AS (SELECT repo_path, line, string_split(regexp_replace(line, '\r$', ''), chr(9)) AS p FROM commit_log_lines),
pl AS (SELECT repo_path, line, p[1] AS "commit", p[2] AS parent_commit, p[3] AS author, p[4] AS date, p[5] AS message,
              coalesce(regexp_full_match(p[1], '[0-9a-f]{40}')
                       AND regexp_full_match(p[4], '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}'), false)
              AS accepted FROM f),
parsed AS (SELECT DISTINCT repo_path, "commit", parent_commit, author, date, message,
                  regexp_extract(repo_path, '[^/]*$') AS repo FROM pl WHERE accepted)"""

INGEST_COMMIT_LOG_SQL = _with(_PARSED_LOG) + """
SELECT p.repo_path, p."commit", p.parent_commit, p.author, p.date, p.message, p.repo, r.id AS repo_id
FROM parsed p LEFT JOIN repo_path r ON r.path = p.repo_path AND r.repo = p.repo"""

_REGISTERED = """inc AS (SELECT DISTINCT repo_path AS path, regexp_extract(repo_path, '[^/]*$') AS repo FROM (
       SELECT repo_path FROM commit_log_lines UNION ALL SELECT repo_path FROM patch_records)),
fresh AS (SELECT * FROM inc WHERE NOT EXISTS (SELECT 1 FROM repo_path r WHERE r.repo = inc.repo AND r.path = inc.path)),
reg AS (SELECT id, repo, path FROM repo_path UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM repo_path) + row_number() OVER (ORDER BY path, repo) AS id, repo, path
        FROM fresh)"""

REGISTER_REPOS_SQL = _with(_REGISTERED) + "SELECT * FROM reg"

APPEND_NEW_COMMITS_SQL = _with(_PARSED_LOG, _REGISTERED) + """
, t AS (SELECT p.*, reg.id AS repo_id FROM parsed p LEFT JOIN reg ON reg.path = p.repo_path AND reg.repo = p.repo)
SELECT "commit", parent_commit, author, date, message, repo, repo_id FROM t
WHERE NOT EXISTS (SELECT 1 FROM git_commit_history s WHERE s.repo_id = t.repo_id AND s."commit" = t."commit")"""

STREAM_COMMIT_LOG_SQL = _with(_PARSED_LOG, _REGISTERED) + """
, t AS (SELECT p.*, reg.id AS repo_id FROM parsed p LEFT JOIN reg ON reg.path = p.repo_path AND reg.repo = p.repo),
fresh_commits AS (SELECT "commit", parent_commit, author, date, message, repo, repo_id FROM t
       WHERE NOT EXISTS (SELECT 1 FROM git_commit_history s WHERE s.repo_id = t.repo_id AND s."commit" = t."commit"))
SELECT DISTINCT * FROM git_commit_history UNION ALL SELECT * FROM fresh_commits"""

COMPACT_COMMIT_HISTORY_SQL = "SELECT DISTINCT * FROM git_commit_history"

COMPACT_CHANGE_HISTORY_SQL = "SELECT DISTINCT * FROM git_diff"

DELETE_REPOSITORIES_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM git_commit_history WHERE repo_id NOT IN (1))
SELECT author, count(*) AS commits,
       {_LIST_TIME.format(x='min(date)')} AS first_commit,
       {_LIST_TIME.format(x='max(date)')} AS last_commit
FROM c WHERE author IS NOT NULL GROUP BY author"""

EXPORT_AUTHOR_SUMMARY_CSV_SQL = _with(_C) + f"""
SELECT author, CAST(count(*) AS VARCHAR) AS commits,
       {_LIST_TIME.format(x='min(date)')} AS first_commit,
       {_LIST_TIME.format(x='max(date)')} AS last_commit
FROM c WHERE author IS NOT NULL GROUP BY author"""

EXPORT_REGISTRY_CSV_SQL = "SELECT CAST(id AS VARCHAR) AS id, repo, path FROM repo_path"

STREAM_DAILY_COMMITS_SQL = _with(_C, _CD) + "SELECT repo_id, day, count(*) AS commit_count FROM cd GROUP BY ALL"

STREAM_AUTHOR_TOTALS_SQL = _with(_C) + """
SELECT author, count(*) AS total_commits, count(DISTINCT repo_id) AS repo_count,
       max(TRY_CAST(substr(date, 1, 10) AS DATE)) AS last_day
FROM c WHERE author IS NOT NULL GROUP BY author"""

_PERIOD = "p AS (SELECT * FROM cd WHERE author IS NOT NULL AND day BETWEEN DATE '2024-01-01' AND DATE '2024-12-31')"

REPOSITORY_REPORT_SQL = _with(_C, _CD, _PERIOD).rstrip() + f""",
x AS (SELECT p.author, g.* FROM p JOIN git_diff g ON g.repo_id = p.repo_id AND g."commit" = p."commit"),
h AS (SELECT repo_id, author, "commit", hunk_no, max(count_add) AS a, max(count_del) AS d FROM x GROUP BY ALL),
l AS (SELECT repo_id, author, sum(a) AS a, sum(d) AS d FROM h GROUP BY ALL),
f AS (SELECT repo_id, author, count(DISTINCT dst_file) AS n FROM x WHERE {_REAL} GROUP BY ALL),
o AS (SELECT repo_id, "commit", {_label(_EXT, 'd')} AS kind FROM (
      SELECT *, row_number() OVER (PARTITION BY repo_id, "commit" ORDER BY hunk_no, dst_file) AS rn FROM x) WHERE rn = 1),
k AS (SELECT p.repo_id, p.author, count(*) AS commits, count(DISTINCT day) AS active_days,
             count(*) FILTER (kind = 'Code') AS code, count(*) FILTER (kind = 'Documentation') AS documentation,
             count(*) FILTER (kind = 'Other') AS other, count(*) FILTER (kind IS NULL) AS unchanged
      FROM p LEFT JOIN o ON o.repo_id = p.repo_id AND o."commit" = p."commit" GROUP BY ALL)
SELECT k.*, coalesce(l.a, 0) AS lines_added, coalesce(l.d, 0) AS lines_deleted, coalesce(f.n, 0) AS files
FROM k LEFT JOIN l USING (repo_id, author) LEFT JOIN f USING (repo_id, author)"""

AUTHOR_REPORT_SQL = _with(_C, _CD, _PERIOD).rstrip() + f""",
t AS (SELECT author, count(*) AS total_commits, count(DISTINCT repo_id) AS repo_count FROM c GROUP BY author),
a AS (SELECT author, count(*) AS period_commits, count(DISTINCT repo_id) AS period_repos FROM p GROUP BY author),
b AS (SELECT author, hour FROM (SELECT author, {_HOUR} AS hour, count(*) AS n FROM p GROUP BY ALL) WHERE hour IS NOT NULL
      QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, hour) = 1),
x AS (SELECT DISTINCT author, dst_file FROM p JOIN git_diff g ON g.repo_id = p.repo_id AND g."commit" = p."commit" WHERE {_REAL}),
f AS (SELECT author, count(*) AS files FROM x GROUP BY author),
m AS (SELECT author, language FROM (SELECT author, {_label(_EXT, 'c')} AS language, count(*) AS n FROM x GROUP BY ALL)
      WHERE language IS NOT NULL QUALIFY row_number() OVER (PARTITION BY author ORDER BY n DESC, language) = 1)
SELECT author, total_commits, repo_count, period_commits, period_repos, hour AS busiest_hour,
       coalesce(files, 0) AS files, language AS main_language
FROM a JOIN t USING (author) LEFT JOIN b USING (author) LEFT JOIN f USING (author) LEFT JOIN m USING (author)"""

LANGUAGE_TRENDS_SQL = _with(_C, _CD).rstrip() + f""",
x AS (SELECT cd.author, year(day) AS year, g.*, {_label(_EXT, 'b')} AS language
      FROM cd JOIN git_diff g ON g.repo_id = cd.repo_id AND g."commit" = cd."commit" WHERE {_REAL}),
h AS (SELECT language, year, author, repo_id, "commit", hunk_no, max(count_add + count_del) AS lines
      FROM x WHERE language IS NOT NULL GROUP BY ALL),
t AS (SELECT language, year, count(DISTINCT (repo_id, "commit")) AS commits, count(DISTINCT author) AS authors, sum(lines) AS lines
      FROM h GROUP BY ALL)
SELECT *, lines / nullif(sum(lines) OVER (PARTITION BY year), 0) AS share FROM t"""

CONTRIBUTOR_RETENTION_SQL = _with(_C, _CD).rstrip() + """,
a AS (SELECT DISTINCT author, date_trunc('quarter', day)::DATE AS quarter FROM cd WHERE author IS NOT NULL),
s AS (SELECT author, min(quarter) AS cohort FROM a GROUP BY author),
k AS (SELECT cohort, count(*) AS cohort_size FROM s GROUP BY cohort),
q AS (SELECT cohort, cohort_size, unnest(generate_series(0, date_diff('quarter', cohort, (SELECT max(quarter) FROM a)))) AS later FROM k),
n AS (SELECT cohort, date_diff('quarter', cohort, quarter) AS later, count(*) AS active FROM a JOIN s USING (author) GROUP BY ALL)
SELECT cohort, later AS quarters_later, cohort_size, coalesce(active, 0) AS active, coalesce(active, 0) / cohort_size AS share
FROM q LEFT JOIN n USING (cohort, later)"""

ISSUE_EFFORT_SQL = _with(_C, _CD).rstrip() + f""",
i AS (SELECT DISTINCT repo_id, "commit", author, TRY_CAST(substr(date, 1, 10) AS DATE) AS day,
             unnest(regexp_extract_all(message, '#([0-9]+)', 1)) AS issue FROM c),
x AS (SELECT i.issue, g.* FROM i JOIN git_diff g ON g.repo_id = i.repo_id AND g."commit" = i."commit"),
h AS (SELECT repo_id, issue, "commit", hunk_no, max(count_add) AS a, max(count_del) AS d FROM x GROUP BY ALL),
l AS (SELECT repo_id, issue, sum(a) AS a, sum(d) AS d FROM h GROUP BY ALL),
f AS (SELECT repo_id, issue, count(DISTINCT dst_file) AS n FROM x WHERE {_REAL} GROUP BY ALL),
t AS (SELECT repo_id, issue, count(*) AS commits, count(DISTINCT author) AS authors, min(day) AS first_day, max(day) AS last_day FROM i GROUP BY ALL)
SELECT t.*, coalesce(a, 0) AS lines_added, coalesce(d, 0) AS lines_deleted, coalesce(n, 0) AS files
FROM t LEFT JOIN l USING (repo_id, issue) LEFT JOIN f USING (repo_id, issue)"""

CODE_OWNERS_SQL = _with(_C).rstrip() + f""",
p AS (SELECT DISTINCT g.repo_id, g."commit", author, string_split(dst_file, '/') AS parts FROM c
      JOIN git_diff g ON g.repo_id = c.repo_id AND g."commit" = c."commit" WHERE author IS NOT NULL AND {_REAL}),
d AS (SELECT *, unnest(range(len(parts))) AS n FROM p),
t AS (SELECT DISTINCT repo_id, "commit", author, array_to_string(parts[1:n], '/') AS directory FROM d),
a AS (SELECT repo_id, directory, author, count(*) AS n FROM t GROUP BY ALL)
SELECT repo_id, directory, first(author ORDER BY n DESC, author) AS owner, max(n) AS owner_commits, sum(n) AS commits, count(*) AS authors
FROM a GROUP BY ALL"""

_TOUCHED = f't AS (SELECT DISTINCT repo_id, "commit", dst_file FROM git_diff WHERE {_REAL})'

CO_CHANGED_FILES_SQL = _with(_TOUCHED).rstrip() + """,
n AS (SELECT repo_id, dst_file, count(*) AS n FROM t GROUP BY ALL),
p AS (SELECT a.repo_id, a.dst_file AS file_a, b.dst_file AS file_b, count(*) AS together
      FROM t a JOIN t b ON a.repo_id = b.repo_id AND a."commit" = b."commit" AND a.dst_file < b.dst_file GROUP BY ALL)
SELECT p.*, a.n AS commits_a, b.n AS commits_b, together / (a.n + b.n - together) AS strength
FROM p JOIN n a ON a.repo_id = p.repo_id AND a.dst_file = file_a JOIN n b ON b.repo_id = p.repo_id AND b.dst_file = file_b"""

COPIED_FRAGMENTS_SQL = """
SELECT src, list_sort(list_distinct(list(repo_id))) AS repo_ids, count(DISTINCT "commit") AS commits
FROM git_diff WHERE is_add AND length(src) >= 100 GROUP BY src
HAVING count(DISTINCT repo_id) > 1 AND count(DISTINCT "commit") > 1"""


REPORT_SQL: dict[str, str] = {
    name[: -len("_SQL")].lower(): value
    for name, value in dict(globals()).items()
    if name.endswith("_SQL") and name.isupper() and isinstance(value, str)
}

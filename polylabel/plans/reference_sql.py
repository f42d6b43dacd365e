"""Reference SQL (DuckDB) for queries whose result plain SQL can state.

Each constant is one self-contained statement over the input tables,
registered as views under their names (``plot_dump``, ``cast_dump``,
``keyword_dump``, ``genre_dump``, ``label_vocab``, ``run_archive``).  They are
written for clarity, not speed - whole-file windows and cross joins are fine
in a test oracle - and tests compare the Spark jobs with them.
"""

from __future__ import annotations

# Latin-1 decoding: DuckDB renders bytes above 0x7F of a BLOB as '\xHH';
# each such escape becomes the code point of the same value.
_LATIN1 = (
    "array_to_string(list_transform(regexp_extract_all(CAST(line AS VARCHAR), '\\\\x[0-9A-F]{2}|[^\\\\]+|\\\\', 0), "
    "lambda tok: CASE WHEN tok SIMILAR TO '\\\\x[0-9A-F]{2}' THEN chr(CAST('0x' || substr(tok, 3, 2) AS INTEGER)) "
    "ELSE tok END), '')"
)

# Java String.hashCode fold over UTF-16 units, modulo 2^20, of the term ``t``.
_BUCKET = (
    "CASE WHEN {t} = '' THEN 0 ELSE CAST(list_reduce(flatten(list_transform(string_split({t}, ''), "
    "lambda ch: CASE WHEN unicode(ch) < 65536 THEN [CAST(unicode(ch) AS BIGINT)] "
    "ELSE [55296 + ((unicode(ch) - 65536) >> 10), 56320 + ((unicode(ch) - 65536) & 1023)] END)), "
    "lambda h, c: (31 * h + c) % 1048576, CAST(0 AS BIGINT)) AS INTEGER) END"
)


def bucket_sql(term: str) -> str:
    return _BUCKET.format(t=term)


# u(seed, key): first eight hex digits of md5(seed || ':' || key) over 2^32.
def draw_sql(seed: int, key: str) -> str:
    return f"(CAST('0x' || substr(md5('{seed}:' || {key}), 1, 8) AS BIGINT) / 4294967296.0)"


# Six-decimal rate, rounded half up on the exact quotient of two counts.
def rate_text_sql(count: str, den: str) -> str:
    micro = f"(({count}) * 2000000 + ({den})) // (2 * ({den}))"
    return (
        f"CASE WHEN ({den}) = 0 THEN 'NaN' ELSE CAST({micro} // 1000000 AS VARCHAR) || '.' || "
        f"lpad(CAST({micro} % 1000000 AS VARCHAR), 6, '0') END"
    )


_DATA_LINES = f"""
cast_lines AS (SELECT file, line_no, {_LATIN1} AS line FROM cast_dump),
all_lines AS (
    SELECT 'plot' AS dump, file, line_no, line FROM plot_dump
    UNION ALL SELECT 'cast', file, line_no, line FROM cast_lines
    UNION ALL SELECT 'keywords', file, line_no, line FROM keyword_dump
    UNION ALL SELECT 'genres', file, line_no, line FROM genre_dump
),
markers(dump, marker) AS (VALUES
    ('plot', repeat('-', 79)),
    ('cast', '----' || chr(9) || chr(9) || chr(9) || '------'),
    ('keywords', '8: THE KEYWORDS LIST'),
    ('genres', '8: THE GENRES LIST')
),
starts AS (
    SELECT a.dump, a.file, min(a.line_no) AS start
    FROM all_lines a JOIN markers m ON a.dump = m.dump AND a.line = m.marker
    GROUP BY a.dump, a.file
),
stops AS (
    SELECT s.dump, s.file, min(r.line_no) AS stop
    FROM starts s
    JOIN all_lines r ON r.dump = s.dump AND r.file = s.file AND r.line = repeat('-', 77) AND r.line_no > s.start
    JOIN all_lines h ON h.dump = r.dump AND h.file = r.file AND h.line_no = r.line_no + 1
        AND h.line = 'SUBMITTING UPDATES'
    GROUP BY s.dump, s.file
),
data_lines AS (
    SELECT a.dump, a.file, a.line_no, a.line
    FROM all_lines a JOIN starts s USING (dump, file) LEFT JOIN stops t USING (dump, file)
    WHERE a.line_no > s.start AND (t.stop IS NULL OR a.line_no < t.stop)
)"""

_PLOT = """
numbered AS (
    SELECT file, line_no, line, starts_with(line, '-') AS sep,
        1 + sum(CASE WHEN starts_with(line, '-') THEN 1 ELSE 0 END)
            OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS record_no
    FROM data_lines WHERE dump = 'plot'
),
trimmed AS (
    SELECT file, line_no, record_no, regexp_replace(line, '[ \\t\\r]+$', '') AS t FROM numbered WHERE NOT sep
),
mv AS (
    SELECT file, record_no, min(line_no) AS mv_line FROM trimmed WHERE starts_with(t, 'MV:') GROUP BY file, record_no
),
pl AS (
    SELECT file, record_no, string_agg(substr(t, 5) || ' ', '' ORDER BY line_no) AS text
    FROM trimmed WHERE starts_with(t, 'PL:') GROUP BY file, record_no
),
records AS (
    SELECT m.file, m.mv_line AS line_no, substr(tr.t, 5) AS entity_id, p.text
    FROM mv m JOIN pl p USING (file, record_no) JOIN trimmed tr ON tr.file = m.file AND tr.line_no = m.mv_line
)"""

_PAIRS = """
keyword_fields AS (
    SELECT file, line_no, line, regexp_split_to_array(line, '\\t+') AS f FROM data_lines WHERE dump = 'keywords'
),
keyword_pairs AS (
    SELECT file, line_no, f[1] AS entity_id, f[2] AS tag FROM keyword_fields
    WHERE len(list_filter(f[2:], lambda x: x <> '')) > 0
),
genre_fields AS (
    SELECT file, line_no, line, regexp_split_to_array(line, '\\t+') AS f FROM data_lines WHERE dump = 'genres'
),
genre_pairs AS (
    SELECT file, line_no, f[1] AS entity_id, f[2] AS label FROM genre_fields
    WHERE len(list_filter(f[2:], lambda x: x <> '')) > 0
),
cast_fields AS (
    SELECT file, line_no, regexp_split_to_array(line, '(\\s\\s+)|\\t+') AS f FROM data_lines WHERE dump = 'cast'
),
cast_carried AS (
    SELECT file, line_no, f,
        coalesce(last_value(CASE WHEN f[1] <> '' THEN f[1] END IGNORE NULLS)
            OVER (PARTITION BY file ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), '') AS tag
    FROM cast_fields
),
cast_pairs AS (
    SELECT file, line_no, tag, f[2] AS entity_id FROM cast_carried WHERE len(list_filter(f[2:], lambda x: x <> '')) > 0
)"""

_LABELS = """
vocab AS (SELECT label_idx, label FROM label_vocab),
encoded AS (SELECT DISTINCT g.entity_id, v.label_idx, v.label FROM genre_pairs g JOIN vocab v ON g.label = v.label),
view_entities AS (
    SELECT DISTINCT 'plot' AS view, entity_id FROM records
    UNION SELECT DISTINCT 'keywords', entity_id FROM keyword_pairs
    UNION SELECT DISTINCT 'actors', entity_id FROM cast_pairs
),
labelled AS (SELECT DISTINCT entity_id FROM encoded),
examples AS (
    SELECT entity_id FROM labelled
    WHERE entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'plot')
      AND entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'keywords')
      AND entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'actors')
),
split AS (
    SELECT entity_id, CASE WHEN """ + draw_sql(11, "entity_id") + """ < 0.7 THEN 'train' ELSE 'test' END AS split
    FROM examples
)"""

_TOKENS = """
record_tokens AS (
    SELECT entity_id, file, line_no,
        CASE WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
    FROM records
),
plot_tf AS (
    SELECT entity_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM (
        SELECT entity_id, """ + bucket_sql("tok") + """ AS bucket FROM (SELECT entity_id, unnest(tokens) AS tok FROM record_tokens)
    ) GROUP BY entity_id, bucket
),
plot_idf AS (
    SELECT bucket, count(*) AS df,
        ln(((SELECT count(DISTINCT entity_id) FROM records) + 1.0) / (count(*) + 1.0)) AS idf
    FROM plot_tf GROUP BY bucket
)"""

_ALL = f"WITH {_DATA_LINES},{_PLOT},{_PAIRS},{_LABELS},{_TOKENS}\n"

STRIP_LIST_HEADER = _ALL + "SELECT dump, file, line_no, line FROM data_lines"

NUMBER_PLOT_RECORDS = _ALL + "SELECT file, line_no, record_no FROM numbered WHERE NOT sep"

ASSEMBLE_PLOT_RECORDS = _ALL + "SELECT file, line_no, entity_id, text FROM records"

PREPARE_PLOT_RECORDS = _ALL + "SELECT file, line_no, entity_id || ':::' || text AS line FROM records"

PARSE_PLOT_TEXT_LINES = _ALL + """SELECT file, line_no, f[1] AS entity_id, f[2] AS text FROM (
    SELECT file, line_no, string_split(entity_id || ':::' || text, ':::') AS f FROM records
) WHERE len(list_filter(f[2:], lambda x: x <> '')) > 0"""

FLATTEN_CAST_LIST = _ALL + "SELECT file, line_no, tag, entity_id FROM cast_pairs"

PREPARE_CAST_PAIRS = _ALL + "SELECT file, line_no, tag || chr(9) || entity_id AS line FROM cast_pairs"

PARSE_KEYWORD_PAIRS = _ALL + "SELECT file, line_no, entity_id, tag FROM keyword_pairs"

PREPARE_KEYWORD_PAIRS = _ALL + "SELECT file, line_no, entity_id || chr(9) || tag AS line FROM keyword_pairs"

PARSE_GENRE_PAIRS = _ALL + "SELECT file, line_no, entity_id, label FROM genre_pairs"

QUARANTINE_BAD_LINES = _ALL + """
SELECT 'keywords' AS dump, file, line_no, line FROM keyword_fields WHERE len(list_filter(f[2:], lambda x: x <> '')) = 0
UNION ALL
SELECT 'genres', file, line_no, line FROM genre_fields WHERE len(list_filter(f[2:], lambda x: x <> '')) = 0
UNION ALL
SELECT 'plot', file, line_no, line FROM (
    SELECT file, line_no, entity_id || ':::' || text AS line, string_split(entity_id || ':::' || text, ':::') AS f
    FROM records
) WHERE len(list_filter(f[2:], lambda x: x <> '')) = 0"""

SAMPLE_VIEW_LINES = _ALL + """SELECT file, line_no, line FROM (
    SELECT file, line_no, entity_id || ':::' || text AS line FROM records
    UNION ALL SELECT file, line_no, tag || chr(9) || entity_id FROM cast_pairs
    UNION ALL SELECT file, line_no, entity_id || chr(9) || tag FROM keyword_pairs
) WHERE """ + draw_sql(5, "file || ':' || CAST(line_no AS VARCHAR)") + " < 0.5"

PERSON_GENRE_FOCUS = _ALL.rstrip("\n") + """,
credits AS (SELECT DISTINCT tag, entity_id FROM cast_pairs WHERE entity_id IN (SELECT entity_id FROM labelled)),
sizes AS (SELECT tag, count(*) AS n_titles FROM credits GROUP BY tag),
per_label AS (SELECT tag, label_idx, label, count(*) AS n FROM credits JOIN encoded USING (entity_id) GROUP BY ALL),
shown AS (SELECT DISTINCT entity_id FROM credits),
base AS (SELECT label, count(*) / (SELECT count(*) FROM shown) AS base_share
    FROM encoded WHERE entity_id IN (SELECT entity_id FROM shown) GROUP BY label)
SELECT tag, n_titles, label AS main_label, n AS n_main, n / n_titles AS share, base_share
FROM per_label JOIN sizes USING (tag) JOIN base USING (label)
QUALIFY row_number() OVER (PARTITION BY tag ORDER BY n DESC, label_idx) = 1"""

RESTRICT_LABELS = _ALL + """SELECT entity_id, label_idx, label FROM encoded WHERE entity_id IN (
    SELECT f[1] FROM (
        SELECT regexp_split_to_array(line, '\\t+') AS f, file, line_no FROM data_lines WHERE dump = 'keywords'
    ) WHERE len(list_filter(f[2:], lambda x: x <> '')) > 0 AND """ + draw_sql(
    5, "file || ':' || CAST(line_no AS VARCHAR)") + """ < 0.5
)"""

TOKENIZE_PLOTS = _ALL + """SELECT entity_id, tokens, CAST(len(tokens) AS BIGINT) AS n_tokens FROM (
    SELECT entity_id, flatten(list(tokens ORDER BY file, line_no)) AS tokens FROM record_tokens GROUP BY entity_id
)"""

HASH_PLOT_TERMS = _ALL + "SELECT entity_id, bucket, tf FROM plot_tf"

FIT_PLOT_IDF = _ALL + "SELECT bucket, df, idf FROM plot_idf"

PLOT_TFIDF = _ALL + "SELECT t.entity_id, t.bucket, t.tf * i.idf AS value FROM plot_tf t JOIN plot_idf i USING (bucket)"

PLOT_TFIDF_MIN_DF = _ALL + (
    "SELECT t.entity_id, t.bucket, t.tf * CASE WHEN i.df >= 2 THEN i.idf ELSE 0.0 END AS value "
    "FROM plot_tf t JOIN plot_idf i USING (bucket)"
)

HASH_KEYWORD_FEATURES = _ALL + (
    "SELECT entity_id, " + bucket_sql("tag") + " AS bucket, CAST(count(*) AS DOUBLE) AS value "
    "FROM keyword_pairs GROUP BY ALL"
)

HASH_CAST_FEATURES = _ALL + (
    "SELECT entity_id, " + bucket_sql("tag") + " AS bucket, CAST(count(*) AS DOUBLE) AS value "
    "FROM cast_pairs GROUP BY ALL"
)

BINARY_TAG_FEATURES = _ALL + (
    "SELECT DISTINCT 'keywords' AS view, entity_id, " + bucket_sql("tag") + " AS bucket, 1.0 AS value FROM keyword_pairs "
    "UNION ALL SELECT DISTINCT 'actors', entity_id, " + bucket_sql("tag") + ", 1.0 FROM cast_pairs"
)

COLLECT_KEYWORD_BAGS = _ALL + (
    "SELECT entity_id, list_sort(list(tag)) AS tags, CAST(count(*) AS BIGINT) AS n_tags FROM keyword_pairs GROUP BY entity_id"
)

COLLECT_CAST_BAGS = _ALL + (
    "SELECT entity_id, list_sort(list(tag)) AS tags, CAST(count(*) AS BIGINT) AS n_tags FROM cast_pairs GROUP BY entity_id"
)

ENCODE_LABELS = _ALL + "SELECT entity_id, CAST(label_idx AS BIGINT) AS label_idx, label FROM encoded"

MULTI_HOT_LABELS = _ALL + """SELECT l.entity_id,
    list(CASE WHEN e.entity_id IS NULL THEN 0.0 ELSE 1.0 END ORDER BY v.label_idx) AS label_vector,
    CAST(count(e.entity_id) AS BIGINT) AS n_labels
FROM labelled l CROSS JOIN vocab v LEFT JOIN encoded e ON e.entity_id = l.entity_id AND e.label_idx = v.label_idx
GROUP BY l.entity_id"""

LABEL_DISTRIBUTION = _ALL + """SELECT label, count(DISTINCT entity_id) AS n_entities, count(*) AS n_pairs,
    label IN (SELECT label FROM vocab) AS in_vocabulary
FROM genre_pairs GROUP BY label"""

DISTINCT_ENTITIES_PER_VIEW = _ALL + "SELECT view, entity_id FROM view_entities"

VIEW_COVERAGE = _ALL + """
SELECT 'labelled' AS view, count(*) AS n FROM labelled
UNION ALL SELECT 'plot', count(*) FROM labelled WHERE entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'plot')
UNION ALL SELECT 'keywords', count(*) FROM labelled
    WHERE entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'keywords')
UNION ALL SELECT 'actors', count(*) FROM labelled WHERE entity_id IN (SELECT entity_id FROM view_entities WHERE view = 'actors')
UNION ALL SELECT 'all', count(*) FROM examples"""

COMMON_SUBSET = _ALL + "SELECT entity_id FROM examples"

JOIN_VIEWS = _ALL + """SELECT x.entity_id,
    list(CASE WHEN e.entity_id IS NULL THEN 0.0 ELSE 1.0 END ORDER BY v.label_idx) AS label_vector,
    true AS has_plot, true AS has_keywords, true AS has_actors
FROM examples x CROSS JOIN vocab v LEFT JOIN encoded e ON e.entity_id = x.entity_id AND e.label_idx = v.label_idx
GROUP BY x.entity_id"""

TRAIN_TEST_SPLIT = _ALL + "SELECT entity_id, split FROM split"

BINARY_TARGETS = _ALL + """SELECT s.entity_id, CAST(v.label_idx AS BIGINT) AS label_idx,
    CASE WHEN e.entity_id IS NULL THEN 0 ELSE 1 END AS y
FROM split s CROSS JOIN vocab v LEFT JOIN encoded e ON e.entity_id = s.entity_id AND e.label_idx = v.label_idx
WHERE s.split = 'train'"""

_ZERO = """,
test AS (SELECT entity_id FROM split WHERE split = 'test'),
n_test AS (SELECT count(*) AS n FROM test),
per_label AS (
    SELECT v.label_idx, v.label, 0 AS fp,
        (SELECT count(*) FROM encoded e JOIN test t USING (entity_id) WHERE e.label_idx = v.label_idx) AS fn
    FROM vocab v
),
zero AS (
    SELECT label_idx AS pos, label, fp, fn, (SELECT n FROM n_test) AS den FROM per_label
    UNION ALL
    SELECT 100000, 'Total', 0, sum(fn), (SELECT n FROM n_test) * (SELECT count(*) FROM vocab) FROM per_label
)"""

ZERO_ITERATION_ERRORS = _ALL.rstrip("\n") + _ZERO + """
SELECT label, CAST(fp AS BIGINT) AS fp, fp / nullif(den, 0) AS fp_rate, CAST(fn AS BIGINT) AS fn,
    fn / nullif(den, 0) AS fn_rate, CAST(fp + fn AS BIGINT) AS n_wrong, (fp + fn) / nullif(den, 0) AS wrong_rate,
    CAST(den - fp - fn AS BIGINT) AS n_right, (den - fp - fn) / nullif(den, 0) AS right_rate
FROM zero"""

ZERO_ITERATION_DETAILS = _ALL.rstrip("\n") + """,
test AS (SELECT entity_id FROM split WHERE split = 'test')
SELECT t.entity_id, t.entity_id || ': correctly classified: [] | not classified: [' ||
    coalesce((SELECT string_agg(e.label, ',' ORDER BY e.label_idx) FROM encoded e WHERE e.entity_id = t.entity_id), '')
    || '] | too much classified: []' AS line
FROM test t"""

_RATES = ", ".join(
    f"CAST({c} AS VARCHAR), {rate_text_sql(c, 'den')}" for c in ("fp", "fn", "fp + fn", "den - fp - fn")
)


def _zero_report(style: str) -> str:
    if style == "text":
        label = ("printf('%s: false-positives: %s (%s) | false-negatives: %s (%s) | %s wrong classifications (%s)"
                 " | right classifications: %s (%s)', label, " + _RATES + ")")
        total = ("printf('## Total: false-positives: %s (%s) | false-negatives: %s (%s) | %s wrong classifications (%s)"
                 " | right classifications: %s (%s) ##', " + _RATES + ")")
    else:
        label = "printf('%s,%s,%s,%s,%s,%s,%s,%s,%s', label, " + _RATES + ")"
        total = "printf('Total,%s,%s,%s,%s,%s,%s,%s,%s', " + _RATES + ")"
    return _ALL.rstrip("\n") + _ZERO + f"""
SELECT CAST(pos + 1 AS INTEGER) AS position, {label} AS line FROM zero WHERE label <> 'Total' AND pos < 100000
UNION ALL
SELECT CAST((SELECT count(*) FROM vocab) + 1 AS INTEGER),
    printf('## Total: 0 of %s (%s) movies completely correctly classified ##', CAST((SELECT n FROM n_test) AS VARCHAR),
        {rate_text_sql('0', '(SELECT n FROM n_test)')})
UNION ALL
SELECT CAST((SELECT count(*) FROM vocab) + 2 AS INTEGER), {total} FROM zero WHERE pos = 100000"""


FORMAT_ZERO_ITERATION_REPORT = _zero_report("text")
FORMAT_ZERO_ITERATION_CSV = _zero_report("csv")

STAGE_COUNTS = _ALL + """
SELECT 'plot_entities' AS stage, count(*) AS n FROM view_entities WHERE view = 'plot'
UNION ALL SELECT 'keyword_entities', count(*) FROM view_entities WHERE view = 'keywords'
UNION ALL SELECT 'actor_entities', count(*) FROM view_entities WHERE view = 'actors'
UNION ALL SELECT 'labelled', count(*) FROM labelled
UNION ALL SELECT 'examples', count(*) FROM split
UNION ALL SELECT 'train', count(*) FROM split WHERE split = 'train'
UNION ALL SELECT 'test', count(*) FROM split WHERE split = 'test'
UNION ALL SELECT 'bad_lines', (SELECT count(*) FROM keyword_fields WHERE len(list_filter(f[2:], lambda x: x <> '')) = 0)
    + (SELECT count(*) FROM genre_fields WHERE len(list_filter(f[2:], lambda x: x <> '')) = 0)"""

# -- run archive ---------------------------------------------------------------------------

_RUNS = r"""
WITH run_lines AS (
    SELECT regexp_extract(file, '(?:^|/)runs/([^/]+)/res([0-9]+)/[^/]+$', 1) AS experiment,
        CAST(nullif(regexp_extract(file, '(?:^|/)runs/([^/]+)/res([0-9]+)/[^/]+$', 2), '') AS INTEGER) AS iterations,
        file, line_no, line
    FROM run_archive
    WHERE regexp_extract(file, '(?:^|/)runs/([^/]+)/res([0-9]+)/[^/]+$', 1) <> ''
),
csv AS (
    SELECT experiment, iterations, string_split(line, ',') AS f FROM run_lines
    WHERE len(string_split(line, ',')) = 9 AND NOT starts_with(line, '## ')
),
prose_total AS (
    SELECT experiment, iterations, regexp_extract(line,
        '^## Total: false-positives: (-?[0-9]+) \(([^)]*)\) \| false-negatives: (-?[0-9]+) \(([^)]*)\) \| (-?[0-9]+) wrong classifications \(([^)]*)\) \| right classifications: (-?[0-9]+) \(([^)]*)\) ##$',
        ['a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS m
    FROM run_lines WHERE regexp_matches(line,
        '^## Total: false-positives: (-?[0-9]+) \(([^)]*)\) \| false-negatives: (-?[0-9]+) \(([^)]*)\) \| (-?[0-9]+) wrong classifications \(([^)]*)\) \| right classifications: (-?[0-9]+) \(([^)]*)\) ##$')
),
prose_label AS (
    SELECT experiment, iterations, regexp_extract(line,
        '^(.*): false-positives: (-?[0-9]+) \(([^)]*)\) \| false-negatives: (-?[0-9]+) \(([^)]*)\) \| (-?[0-9]+) wrong classifications \(([^)]*)\) \| right classifications: (-?[0-9]+) \(([^)]*)\)$',
        ['l', 'a', 'b', 'c', 'd', 'e', 'f', 'g', 'h']) AS m
    FROM run_lines WHERE NOT starts_with(line, '## Total: ') AND regexp_matches(line,
        '^(.*): false-positives: (-?[0-9]+) \(([^)]*)\) \| false-negatives: (-?[0-9]+) \(([^)]*)\) \| (-?[0-9]+) wrong classifications \(([^)]*)\) \| right classifications: (-?[0-9]+) \(([^)]*)\)$')
),
texts AS (
    SELECT experiment, iterations, f[1] AS label, f[2] AS fp, f[3] AS fp_rate, f[4] AS fn, f[5] AS fn_rate,
        f[6] AS n_wrong, f[7] AS wrong_rate, f[8] AS n_right, f[9] AS right_rate FROM csv
    UNION ALL
    SELECT experiment, iterations, 'Total', m.a, m.b, m.c, m.d, m.e, m.f, m.g, m.h FROM prose_total
    UNION ALL
    SELECT experiment, iterations, m.l, m.a, m.b, m.c, m.d, m.e, m.f, m.g, m.h FROM prose_label
),
results AS (
    SELECT experiment, iterations, label, CAST(fp AS BIGINT) AS fp, CAST(fp_rate AS DOUBLE) AS fp_rate,
        CAST(fn AS BIGINT) AS fn, CAST(fn_rate AS DOUBLE) AS fn_rate, CAST(n_wrong AS BIGINT) AS n_wrong,
        CAST(wrong_rate AS DOUBLE) AS wrong_rate, CAST(n_right AS BIGINT) AS n_right,
        CAST(right_rate AS DOUBLE) AS right_rate
    FROM texts
),
exact AS (
    SELECT experiment, iterations,
        CAST(regexp_extract(line, '^## Total: ([0-9]+) of ([0-9]+) \(([^)]*)\) \S+ completely correctly classified ##$', 1) AS BIGINT) AS n_exact,
        CAST(regexp_extract(line, '^## Total: ([0-9]+) of ([0-9]+) \(([^)]*)\) \S+ completely correctly classified ##$', 2) AS BIGINT) AS n,
        CAST(regexp_extract(line, '^## Total: ([0-9]+) of ([0-9]+) \(([^)]*)\) \S+ completely correctly classified ##$', 3) AS DOUBLE) AS rate
    FROM run_lines
    WHERE regexp_matches(line, '^## Total: ([0-9]+) of ([0-9]+) \(([^)]*)\) \S+ completely correctly classified ##$')
)
"""

COLLECT_RUN_RESULTS = _RUNS + "SELECT * FROM results"

FILTER_RUN_RESULTS = _RUNS + (
    "SELECT * FROM results WHERE label IN (SELECT label FROM label_vocab) AND label <> 'Total'"
)

SWEEP_SETBACKS = _RUNS + """
SELECT experiment, label, iterations, previous_iterations, fp - previous_fp AS fp_change, fn - previous_fn AS fn_change,
    fp + fn - previous_fp - previous_fn AS errors_change
FROM (
    SELECT *, lag(iterations) OVER runs AS previous_iterations, lag(fp) OVER runs AS previous_fp,
        lag(fn) OVER runs AS previous_fn
    FROM results WINDOW runs AS (PARTITION BY experiment, label ORDER BY iterations)
) WHERE fp + fn > previous_fp + previous_fn"""

LEARNING_CURVE = _RUNS + (
    "SELECT experiment, replace(regexp_extract(experiment, '^[^-]*-(.*)$', 1), '-', '+') AS view_set, "
    "iterations, n_exact, n, rate FROM exact"
)

BEST_RUN_PER_EXPERIMENT = _RUNS + """
SELECT e.experiment, e.iterations, e.n_exact, e.n, e.rate, r.wrong_rate FROM (
    SELECT *, row_number() OVER (PARTITION BY experiment
        ORDER BY CAST(n_exact AS DOUBLE) / nullif(n, 0) DESC NULLS LAST, iterations) AS rk FROM exact
) e LEFT JOIN results r ON r.experiment = e.experiment AND r.iterations = e.iterations AND r.label = 'Total'
WHERE e.rk = 1"""

MISSING_RUNS = _RUNS + """
SELECT e.experiment, CAST(k.iterations AS INTEGER) AS iterations
FROM (SELECT DISTINCT experiment FROM run_lines) e CROSS JOIN (SELECT unnest(range(0, 101, 5)) AS iterations) k
WHERE NOT EXISTS (SELECT 1 FROM run_lines r WHERE r.experiment = e.experiment AND r.iterations = k.iterations)"""

REPAIR_RUN_RIGHTS = _RUNS + """
SELECT r.experiment, r.iterations, r.label, r.n_right AS n_right_archived, x.n - r.fp - r.fn AS n_right,
    CAST(x.n - r.fp - r.fn AS DOUBLE) / nullif(x.n, 0) AS right_rate, r.n_right <> x.n - r.fp - r.fn AS changed
FROM results r JOIN (SELECT experiment, iterations, max(n) AS n FROM exact GROUP BY ALL) x USING (experiment, iterations)
WHERE r.label <> 'Total'"""

AUDIT_RUN_ARCHIVE = _RUNS + """,
runs AS (SELECT DISTINCT experiment, iterations FROM run_lines),
ex AS (SELECT experiment, iterations, max(n) AS n FROM exact GROUP BY ALL),
lab AS (
    SELECT r.experiment, r.iterations, count(*) AS n_label_lines, sum(r.fp) AS sfp, sum(r.fn) AS sfn,
        count(*) FILTER (WHERE r.n_right = x.n - 2 * r.fn AND r.fp > 0) AS legacy,
        count(*) FILTER (WHERE r.n_right = x.n - r.fp - r.fn) AS correct
    FROM results r LEFT JOIN ex x USING (experiment, iterations) WHERE r.label <> 'Total' GROUP BY ALL
),
tot AS (SELECT experiment, iterations, fp, fn, n_right FROM results WHERE label = 'Total')
SELECT u.experiment, u.iterations, x.n, CAST(coalesce(l.n_label_lines, 0) AS BIGINT) AS n_label_lines,
    t.fp IS NOT NULL AS has_total, x.n IS NOT NULL AS has_exact,
    coalesce(l.n_label_lines, 0) = (SELECT count(*) FROM label_vocab) AND t.fp IS NOT NULL AND x.n IS NOT NULL AS complete,
    CASE WHEN x.n IS NOT NULL THEN CAST(coalesce(l.legacy, 0) AS BIGINT) END AS legacy_rows,
    CASE WHEN x.n IS NOT NULL THEN CAST(coalesce(l.correct, 0) AS BIGINT) END AS correct_rows,
    CASE WHEN t.fp IS NOT NULL AND x.n IS NOT NULL AND l.n_label_lines = (SELECT count(*) FROM label_vocab)
        THEN t.fp = coalesce(l.sfp, 0) AND t.fn = coalesce(l.sfn, 0)
        AND t.n_right = (SELECT count(*) FROM label_vocab) * x.n - t.fp - t.fn END AS total_ok
FROM runs u LEFT JOIN lab l USING (experiment, iterations) LEFT JOIN ex x USING (experiment, iterations)
LEFT JOIN tot t USING (experiment, iterations)"""


def by_query() -> dict[str, str]:
    """Reference SQL keyed by query name."""
    names = [
        "strip_list_header", "number_plot_records", "assemble_plot_records", "prepare_plot_records",
        "parse_plot_text_lines", "flatten_cast_list", "prepare_cast_pairs", "parse_keyword_pairs",
        "prepare_keyword_pairs", "parse_genre_pairs", "quarantine_bad_lines", "sample_view_lines",
        "restrict_labels", "person_genre_focus", "tokenize_plots", "hash_plot_terms", "fit_plot_idf", "plot_tfidf", "plot_tfidf_min_df",
        "hash_keyword_features", "hash_cast_features", "binary_tag_features", "collect_keyword_bags",
        "collect_cast_bags", "encode_labels", "multi_hot_labels", "label_distribution",
        "distinct_entities_per_view", "view_coverage", "common_subset", "join_views", "train_test_split",
        "binary_targets", "zero_iteration_errors", "zero_iteration_details", "format_zero_iteration_report",
        "format_zero_iteration_csv", "stage_counts", "collect_run_results", "filter_run_results",
        "learning_curve", "best_run_per_experiment", "missing_runs", "sweep_setbacks", "repair_run_rights", "audit_run_archive",
    ]
    out = {n: globals()[n.upper()] for n in names}
    out["classify_documents_language"] = CLASSIFY_DOCUMENTS_LANGUAGE
    out["pivot_runs"] = PIVOT_RUNS
    out["write_run_pivot"] = WRITE_RUN_PIVOT
    return out


def _doc_step(k: int) -> str:
    """Margins of the training documents under w_(k-1), then w_k."""
    eta = f"(1.0 / sqrt({k}.0))"
    return f"""
m{k - 1} AS (
    SELECT y.entity_id, y.label_idx, y.y, coalesce(sum(x.v * w.w), 0.0) AS m
    FROM y LEFT JOIN x ON x.entity_id = y.entity_id
    LEFT JOIN w{k - 1} w ON w.label_idx = y.label_idx AND w.bucket = x.bucket
    WHERE y.split = 'train' GROUP BY y.entity_id, y.label_idx, y.y
),
g{k} AS (
    SELECT m.label_idx, x.bucket, sum(m.y * x.v) AS g
    FROM m{k - 1} m JOIN x ON x.entity_id = m.entity_id WHERE m.y * m.m < 1 GROUP BY m.label_idx, x.bucket
),
w{k} AS (
    SELECT coalesce(a.label_idx, b.label_idx) AS label_idx, coalesce(a.bucket, b.bucket) AS bucket,
        (1.0 - {eta} * 0.01) * coalesce(a.w, 0.0) + {eta} / (SELECT n FROM n) * coalesce(b.g, 0.0) AS w
    FROM w{k - 1} a FULL JOIN g{k} b ON a.label_idx = b.label_idx AND a.bucket = b.bucket
),"""


# The language job unrolled for its three training steps.
CLASSIFY_DOCUMENTS_LANGUAGE = f"""
WITH docs AS (
    SELECT CAST(doc_id AS VARCHAR) AS entity_id, replace(text, chr(10), ' ') AS text, lang FROM documents
),
toks AS (
    SELECT entity_id,
        CASE WHEN rtrim(text, ' ') = '' THEN CAST([] AS VARCHAR[]) ELSE string_split(rtrim(text, ' '), ' ') END AS tokens
    FROM docs
),
tf AS (
    SELECT entity_id, bucket, CAST(count(*) AS DOUBLE) AS tf FROM (
        SELECT entity_id, {bucket_sql('tok')} AS bucket FROM (SELECT entity_id, unnest(tokens) AS tok FROM toks)
    ) GROUP BY entity_id, bucket
),
idf AS (SELECT bucket, ln(((SELECT count(*) FROM docs) + 1.0) / (count(*) + 1.0)) AS idf FROM tf GROUP BY bucket),
x AS (SELECT t.entity_id, t.bucket, t.tf * i.idf AS v FROM tf t JOIN idf i USING (bucket)),
labs(label_idx, label) AS (VALUES (0, 'de'), (1, 'en'), (2, 'es'), (3, 'fr')),
split AS (
    SELECT entity_id, lang, CASE WHEN {draw_sql(11, 'entity_id')} < 0.7 THEN 'train' ELSE 'test' END AS split FROM docs
),
y AS (
    SELECT s.entity_id, l.label_idx, CASE WHEN s.lang = l.label THEN 1.0 ELSE -1.0 END AS y, s.split
    FROM split s CROSS JOIN labs l
),
n AS (SELECT CAST(count(*) AS DOUBLE) AS n FROM split WHERE split = 'train'),
w0 AS (SELECT CAST(NULL AS INTEGER) AS label_idx, CAST(NULL AS INTEGER) AS bucket, 0.0 AS w WHERE false),
{_doc_step(1)}{_doc_step(2)}{_doc_step(3)}
mt AS (
    SELECT y.entity_id, y.label_idx, y.y, coalesce(sum(x.v * w.w), 0.0) AS m
    FROM y LEFT JOIN x ON x.entity_id = y.entity_id LEFT JOIN w3 w ON w.label_idx = y.label_idx AND w.bucket = x.bucket
    WHERE y.split = 'test' GROUP BY y.entity_id, y.label_idx, y.y
),
per AS (
    SELECT l.label_idx, l.label,
        count(*) FILTER (WHERE mt.y < 0 AND mt.m > 0) AS fp,
        count(*) FILTER (WHERE mt.y > 0 AND mt.m <= 0) AS fn,
        (SELECT count(*) FROM split WHERE split = 'test') AS den
    FROM labs l LEFT JOIN mt ON mt.label_idx = l.label_idx GROUP BY l.label_idx, l.label
)
SELECT label, CAST(fp AS BIGINT) AS fp, fp / nullif(den, 0) AS fp_rate, CAST(fn AS BIGINT) AS fn,
    fn / nullif(den, 0) AS fn_rate, CAST(fp + fn AS BIGINT) AS n_wrong, (fp + fn) / nullif(den, 0) AS wrong_rate,
    CAST(den - fp - fn AS BIGINT) AS n_right, (den - fp - fn) / nullif(den, 0) AS right_rate
FROM per"""


_METRICS = ["fp", "fp_rate", "fn", "fn_rate", "n_wrong", "wrong_rate", "n_right", "right_rate"]

# Runs as columns: experiment x vocabulary label x metric, one column per
# iteration count 0, 5, ..., 100.
PIVOT_RUNS = _RUNS + """,
metric_names(metric, metric_pos) AS (VALUES """ + ", ".join(
    f"('{m}', {i + 1})" for i, m in enumerate(_METRICS)) + """),
filtered AS (SELECT * FROM results WHERE label IN (SELECT label FROM label_vocab) AND label <> 'Total'),
long AS (""" + " UNION ALL ".join(
    f"SELECT experiment, iterations, label, '{m}' AS metric, CAST({m} AS DOUBLE) AS v FROM filtered" for m in _METRICS
) + """),
grid AS (
    SELECT e.experiment, v.label, m.metric, m.metric_pos
    FROM (SELECT DISTINCT experiment FROM filtered) e CROSS JOIN label_vocab v CROSS JOIN metric_names m
)
SELECT g.experiment, g.label, g.metric, CAST(g.metric_pos AS INTEGER) AS metric_pos, """ + ", ".join(
    f"max(CASE WHEN l.iterations = {k} THEN l.v END) AS it_{k}" for k in range(0, 101, 5)
) + """
FROM grid g LEFT JOIN long l ON l.experiment = g.experiment AND l.label = g.label AND l.metric = g.metric
GROUP BY g.experiment, g.label, g.metric, g.metric_pos"""

# The run pivot as ';'-separated lines of the values as printed in the archive.
WRITE_RUN_PIVOT = _RUNS + """,
metric_names(metric, metric_pos) AS (VALUES """ + ", ".join(
    f"('{m}', {i + 1})" for i, m in enumerate(_METRICS)) + """),
filtered AS (SELECT * FROM texts WHERE label IN (SELECT label FROM label_vocab) AND label <> 'Total'),
long AS (""" + " UNION ALL ".join(
    f"SELECT experiment, iterations, label, '{m}' AS metric, {m} AS v FROM filtered" for m in _METRICS
) + """),
grid AS (
    SELECT e.experiment, v.label, m.metric, m.metric_pos
    FROM (SELECT DISTINCT experiment FROM filtered) e CROSS JOIN label_vocab v CROSS JOIN metric_names m
)
SELECT g.experiment, g.label, CAST(g.metric_pos AS INTEGER) AS metric_pos, g.label || ';' || g.metric || ';' || """ + \
    " || ';' || ".join(
        f"coalesce(max(CASE WHEN l.iterations = {k} THEN l.v END), '')" for k in range(0, 101, 5)
    ) + """ AS line
FROM grid g LEFT JOIN long l ON l.experiment = g.experiment AND l.label = g.label AND l.metric = g.metric
GROUP BY g.experiment, g.label, g.metric, g.metric_pos"""

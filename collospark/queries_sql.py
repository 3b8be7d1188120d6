"""Reference SQL for the named analyses, in DuckDB's dialect.

Each constant states, over the raw tables registered as views under their
own names, what the query of the same name in ``collospark.queries``
returns.  The tests run both and compare.  The SQL is written for clarity,
not speed, and shares its common steps (record parsing, stop words, counts,
scores) through the fragments below.

DuckDB notes: ``//`` on integers truncates toward zero like Spark's ``div``;
``sum`` of BIGINT is HUGEINT and is cast back; there is no ``log1p``, so
``_LOG1P`` uses a short series near zero.
"""

from __future__ import annotations

# ---- shared fragments -------------------------------------------------------

# Parsed records: fields f, and for 2-grams tokens t, with the first failing
# test as reason (NULL when well-formed).
_PARSED = r"""
u_split AS (
  SELECT rec_id, source_file, line, landed_at,
         string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f
  FROM unigram_lines
),
u_parsed AS (
  SELECT 1 AS "order", rec_id, source_file, line, landed_at, f[1] AS w1, NULL::VARCHAR AS w2,
         CASE WHEN len(f) <> 5 THEN 'field_count'
              WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false) THEN 'bad_year'
              WHEN NOT coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) THEN 'bad_count'
         END AS reason,
         TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS occurrences
  FROM u_split
),
b_split AS (
  SELECT rec_id, source_file, line, landed_at, f,
         string_split(regexp_replace(f[1], ' +$', ''), ' ') AS t
  FROM (SELECT *, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM bigram_lines)
),
b_parsed AS (
  SELECT 2 AS "order", rec_id, source_file, line, landed_at, t[1] AS w1, t[2] AS w2,
         CASE WHEN len(f) <> 5 THEN 'field_count'
              WHEN len(t) <> 2 THEN 'token_count'
              WHEN NOT coalesce(regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL, false) THEN 'bad_year'
              WHEN NOT coalesce(regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL, false) THEN 'bad_count'
         END AS reason,
         TRY_CAST(f[2] AS INTEGER) AS year, TRY_CAST(f[3] AS BIGINT) AS occurrences
  FROM b_split
),
u_loaded AS (
  SELECT rec_id, w1 AS word, year, occurrences FROM u_parsed WHERE reason IS NULL
),
b_loaded AS (
  SELECT rec_id, w1, w2, year, occurrences FROM b_parsed WHERE reason IS NULL
)"""

_STOP = r"""
stop AS (
  SELECT DISTINCT CASE WHEN line_no = 1 THEN regexp_replace(replace(line, chr(13), ''), '^' || chr(65279), '')
                       ELSE replace(line, chr(13), '') END AS word
  FROM stopword_lines
)"""


def _passes(word: str) -> str:
    return (f"(length(replace({word}, ' ', '')) >= 2 AND "
            f"lower(replace({word}, ' ', '')) NOT IN (SELECT word FROM stop))")


_KEPT = f"""
u_kept AS (
  SELECT rec_id, word, year, occurrences, year // 10 AS decade FROM u_loaded WHERE {_passes('word')}
),
b_kept AS (
  SELECT rec_id, w1, w2, year, occurrences, year // 10 AS decade FROM b_loaded
  WHERE {_passes('w1')} AND {_passes('w2')}
)"""

_COUNTS = r"""
words AS (
  SELECT decade, word, CAST(sum(occurrences) AS BIGINT) AS c FROM u_kept GROUP BY decade, word
),
totals AS (
  SELECT decade, CAST(sum(c) AS BIGINT) AS n FROM words GROUP BY decade
),
pairs AS (
  SELECT decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM b_kept GROUP BY decade, w1, w2
),
first_joined AS (
  SELECT p.decade, p.w1, p.w2, p.c12, coalesce(a.c, 0) AS c1, coalesce(t.n, 0) AS n
  FROM pairs p
  LEFT JOIN words a ON a.decade = p.decade AND a.word = p.w1
  LEFT JOIN totals t ON t.decade = p.decade
),
pair_counts AS (
  SELECT f.decade, f.w1, f.w2, f.c12, f.c1, coalesce(b.c, 0) AS c2, f.n
  FROM first_joined f
  LEFT JOIN words b ON b.decade = f.decade AND b.word = f.w2
)"""


def _log1p(x: str) -> str:
    return (f"(CASE WHEN abs({x}) < 1e-4 THEN ({x}) - ({x})*({x})/2 + ({x})*({x})*({x})/3 "
            f"- ({x})*({x})*({x})*({x})/4 ELSE ln(1 + ({x})) END)")


def _stable_cte(name: str, source: str, keep: str) -> str:
    """CTE ``name`` with the stable score ``llr`` of every row of ``source``."""
    cells = f"""
{name}_cells AS (
  SELECT {keep}, n::DOUBLE AS nd,
         c12::DOUBLE AS o11, (c1 - c12)::DOUBLE AS o12, (c2 - c12)::DOUBLE AS o21,
         (n - c1 - c2 + c12)::DOUBLE AS o22,
         CASE WHEN n > 0 THEN c1::DOUBLE * c2::DOUBLE / n::DOUBLE END AS e11,
         CASE WHEN n > 0 THEN c1::DOUBLE * (n - c2)::DOUBLE / n::DOUBLE END AS e12,
         CASE WHEN n > 0 THEN (n - c1)::DOUBLE * c2::DOUBLE / n::DOUBLE END AS e21,
         CASE WHEN n > 0 THEN (n - c1)::DOUBLE * (n - c2)::DOUBLE / n::DOUBLE END AS e22
  FROM {source}
),"""

    def term(o: str, sign: str, e: str) -> str:
        ratio = f"{sign}(o11 - e11) / {e}"
        return f"CASE WHEN {o} > 0 THEN {o} * {_log1p(ratio)} ELSE 0 END"

    total = " + ".join([term("o11", "", "e11"), term("o12", "-", "e12"),
                        term("o21", "-", "e21"), term("o22", "", "e22")])
    scored = f"""
{name} AS (
  SELECT {keep},
         CASE WHEN nd <= 0 OR o11 < 0 OR o12 < 0 OR o21 < 0 OR o22 < 0 THEN 0.0
              ELSE greatest(0.0, 2 * ({total})) END AS llr
  FROM {name}_cells
)"""
    return cells + scored


_SCORES = _stable_cte("scores", "pair_counts", "decade, w1, w2, c12, c1, c2, n")

_PROBS = r"""
probs AS (
  SELECT decade, w1, w2, c12, c1, c2, n,
         CASE WHEN n = 0 THEN 0.5 ELSE c2::DOUBLE / n END AS p,
         CASE WHEN c1 = 0 THEN 0.25 ELSE c12::DOUBLE / c1 END AS p1,
         CASE WHEN n - c1 = 0 THEN (c2 - c12)::DOUBLE / 2 ELSE (c2 - c12)::DOUBLE / (n - c1) END AS p2
  FROM pair_counts
)"""


def _lik(k: str, m: str, x: str) -> str:
    return f"(pow({x}, ({k})::DOUBLE) * pow(1 - {x}, (({m}) - ({k}))::DOUBLE))"


_DIRECT = f"""
direct_l AS (
  SELECT decade, w1, w2, c12, c1, c2, n,
         {_lik('c12', 'c1', 'p')} AS l1, {_lik('c2 - c12', 'n - c1', 'p')} AS l2,
         {_lik('c12', 'c1', 'p1')} AS l3, {_lik('c2 - c12', 'n - c1', 'p2')} AS l4
  FROM probs
),
direct_raw AS (
  SELECT decade, w1, w2, c12, c1, c2, n,
         CASE WHEN l1 > 0 AND l2 > 0 AND l3 > 0 AND l4 > 0
                   AND isfinite(l1) AND isfinite(l2) AND isfinite(l3) AND isfinite(l4)
              THEN -2 * (ln(l1) + ln(l2) - ln(l3) - ln(l4)) END AS raw
  FROM direct_l
),
direct AS (
  SELECT decade, w1, w2, c12, c1, c2, n,
         CASE WHEN raw IS NOT NULL AND isfinite(raw) THEN raw ELSE 0.0 END AS llr
  FROM direct_raw
)"""

_BASE = ",".join([_PARSED, _STOP, _KEPT, _COUNTS])


def _with(*parts: str) -> str:
    return "WITH " + ",".join(parts).strip() + "\n"


def _ranked(source: str, cut: str = "") -> str:
    return f"""
SELECT decade::INTEGER AS decade, rnk::INTEGER AS rank, w1, w2, llr FROM (
  SELECT decade, w1, w2, llr,
         row_number() OVER (PARTITION BY decade ORDER BY round(llr, 6) DESC, w1, w2) AS rnk
  FROM {source}
) {cut}"""


# ---- ingest -----------------------------------------------------------------

LOAD_UNIGRAMS_SQL = _with(_PARSED) + "SELECT rec_id, word, year, occurrences FROM u_loaded"

LOAD_BIGRAMS_SQL = _with(_PARSED) + "SELECT rec_id, w1, w2, year, occurrences FROM b_loaded"

REJECTED_RECORDS_SQL = _with(_PARSED) + """
SELECT "order", rec_id, source_file, line, reason FROM u_parsed WHERE reason IS NOT NULL
UNION ALL
SELECT "order", rec_id, source_file, line, reason FROM b_parsed WHERE reason IS NOT NULL"""

READ_STOPWORDS_SQL = _with(_STOP) + "SELECT word FROM stop"

FILTER_UNIGRAMS_SQL = _with(_BASE) + "SELECT rec_id, word, year, occurrences FROM u_kept"

FILTER_BIGRAMS_SQL = _with(_BASE) + "SELECT rec_id, w1, w2, year, occurrences FROM b_kept"

WITH_DECADE_SQL = _with(_BASE) + "SELECT rec_id, w1, w2, year, occurrences, decade::INTEGER AS decade FROM b_kept"

# ---- counts and joins -------------------------------------------------------

DECADE_TOTALS_SQL = _with(_BASE) + "SELECT decade::INTEGER AS decade, n FROM totals"

UNIGRAM_COUNTS_SQL = _with(_BASE) + """
SELECT w.decade::INTEGER AS decade, w.word, w.c, t.n FROM words w JOIN totals t USING (decade)"""

BIGRAM_COUNTS_SQL = _with(_BASE) + "SELECT decade::INTEGER AS decade, w1, w2, c12 FROM pairs"

ATTACH_FIRST_COUNT_SQL = _with(_BASE) + """
SELECT decade::INTEGER AS decade, w1, w2, c12, c1, n FROM first_joined"""

ATTACH_SECOND_COUNT_SQL = _with(_BASE) + """
SELECT decade::INTEGER AS decade, w1, w2, c12, c1, c2, n FROM pair_counts"""

# ---- scoring and ranking ----------------------------------------------------

PAIR_PROBABILITIES_SQL = _with(_BASE, _PROBS) + """
SELECT decade::INTEGER AS decade, w1, w2, c12, c1, c2, n, p, p1, p2 FROM probs"""

SCORE_PAIRS_SQL = _with(_BASE, _SCORES) + "SELECT decade::INTEGER AS decade, w1, w2, llr FROM scores"

SCORE_PAIRS_DIRECT_SQL = _with(_BASE, _PROBS, _DIRECT) + """
SELECT decade::INTEGER AS decade, w1, w2, llr FROM direct"""

RANK_PAIRS_SQL = _with(_BASE, _SCORES) + _ranked("scores")

TOP_COLLOCATIONS_SQL = _with(_BASE, _SCORES) + _ranked("scores", "WHERE rnk <= 100")

EXTRACT_COLLOCATIONS_SQL = TOP_COLLOCATIONS_SQL

COLLOCATIONS_FROM_COUNTS_SQL = TOP_COLLOCATIONS_SQL

ATTACH_TOTALS_SQL = UNIGRAM_COUNTS_SQL

READ_NGRAM_LINES_SQL = """
SELECT rec_id, source_file, line, landed_at FROM unigram_lines
UNION ALL
SELECT rec_id, source_file, line, landed_at FROM bigram_lines"""

EXTRACT_COLLOCATIONS_DIRECT_SQL = _with(_BASE, _PROBS, _DIRECT) + _ranked("direct", "WHERE rnk <= 100")


# ---- stage files ------------------------------------------------------------

# Layout of each stage: field count, number fields (position, name, kind) and
# word fields (position, name).
_STAGE_LAYOUTS = {
    "decade_totals": (2, [(1, "decade", "int"), (2, "n", "long")], []),
    "unigram_counts": (6, [(3, "decade", "int"), (4, "n", "long"), (5, "c", "long")], [(1, "word")]),
    "bigram_counts": (6, [(3, "decade", "int"), (6, "c12", "long")], [(1, "w1"), (2, "w2")]),
    "first_joined": (6, [(3, "decade", "int"), (4, "c1", "long"), (5, "c12", "long"), (6, "n", "long")],
                     [(1, "w1"), (2, "w2")]),
    "scores": (4, [(3, "decade", "int"), (4, "llr", "score")], [(1, "w1"), (2, "w2")]),
}

_SCORE_TEXT = r"[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?"


def _number_ok(x: str, kind: str) -> str:
    if kind == "score":
        return (f"coalesce({x} IN ('NaN', 'Infinity', '-Infinity') OR "
                f"(regexp_full_match({x}, '{_SCORE_TEXT}') AND TRY_CAST({x} AS DOUBLE) IS NOT NULL), false)")
    sql_type = "INTEGER" if kind == "int" else "BIGINT"
    return f"coalesce(regexp_full_match({x}, '[+-]?[0-9]+') AND TRY_CAST({x} AS {sql_type}) IS NOT NULL, false)"


def _number_value(x: str, kind: str) -> str:
    if kind == "score":
        return (f"CASE {x} WHEN 'NaN' THEN 'NaN'::DOUBLE WHEN 'Infinity' THEN 'inf'::DOUBLE "
                f"WHEN '-Infinity' THEN '-inf'::DOUBLE ELSE TRY_CAST({x} AS DOUBLE) END")
    return f"TRY_CAST({x} AS {'INTEGER' if kind == 'int' else 'BIGINT'})"


def _stage_cte(stage: str) -> str:
    """CTE ``st_<stage>``: the stage's lines with typed columns and reason."""
    count, numbers, words = _STAGE_LAYOUTS[stage]
    checks = " AND ".join(_number_ok(f"f[{pos}]", kind) for pos, _, kind in numbers)
    marker = "WHEN f[2] <> '*' THEN 'bad_marker' " if stage == "unigram_counts" else ""
    cols = [f"f[{pos}] AS {name}" for pos, name in words]
    cols += [f"{_number_value(f'f[{pos}]', kind)} AS {name}" for pos, name, kind in numbers]
    return f"""
st_{stage} AS (
  SELECT row_id, stage, part_file, line, f[2] AS field2, {', '.join(cols)},
         CASE WHEN len(f) <> {count} THEN 'field_count' {marker}
              WHEN NOT ({checks}) THEN 'bad_number' END AS reason
  FROM (SELECT *, string_split(regexp_replace(line, '\\t+$', ''), chr(9)) AS f
        FROM stage_lines WHERE stage = '{stage}')
)"""


_STAGES = ",".join(_stage_cte(s) for s in _STAGE_LAYOUTS) + r""",
stored_totals AS (
  SELECT decade, CAST(sum(n) AS BIGINT) AS n FROM st_decade_totals WHERE reason IS NULL GROUP BY decade
),
stored_words AS (
  SELECT decade, word, CAST(sum(c) AS BIGINT) AS c, max(n) AS n
  FROM st_unigram_counts WHERE reason IS NULL GROUP BY decade, word
),
stored_pairs AS (
  SELECT decade, w1, w2, CAST(sum(c12) AS BIGINT) AS c12
  FROM st_bigram_counts WHERE reason IS NULL GROUP BY decade, w1, w2
),
stored_first AS (
  SELECT decade, w1, w2, CAST(sum(c12) AS BIGINT) AS c12, max(c1) AS c1, max(n) AS n
  FROM st_first_joined WHERE reason IS NULL GROUP BY decade, w1, w2
),
stored_scores AS (
  SELECT row_id, decade, w1, w2, llr FROM st_scores WHERE reason IS NULL
),
stored_word_n AS (
  SELECT decade, max(n) AS n FROM stored_words GROUP BY decade
)"""

READ_DECADE_TOTAL_STAGE_SQL = _with(_STAGES) + "SELECT decade, n FROM stored_totals"

READ_UNIGRAM_COUNT_STAGE_SQL = _with(_STAGES) + "SELECT decade, word, c, n FROM stored_words"

READ_BIGRAM_COUNT_STAGE_SQL = _with(_STAGES) + "SELECT decade, w1, w2, c12 FROM stored_pairs"

READ_FIRST_JOINED_STAGE_SQL = _with(_STAGES) + "SELECT decade, w1, w2, c12, c1, n FROM stored_first"

READ_SCORE_STAGE_SQL = _with(_STAGES) + "SELECT row_id, decade, w1, w2, llr FROM stored_scores"

CLEAN_SCORES_SQL = _with(_STAGES) + """
SELECT row_id, decade, w1, w2,
       CASE WHEN isnan(llr) OR llr = 'inf'::DOUBLE THEN 0.0 ELSE llr END AS llr
FROM stored_scores"""

STAGE_LINE_REJECTS_SQL = _with(_STAGES) + "\nUNION ALL\n".join(
    f"SELECT row_id, stage, part_file, line, reason FROM st_{s} WHERE reason IS NOT NULL"
    for s in _STAGE_LAYOUTS)

READ_MIXED_STAGES_SQL = _with(_STAGES) + """
SELECT row_id, CASE WHEN field2 = '*' THEN 'unigram' ELSE 'bigram' END AS kind, decade, w1,
       CASE WHEN field2 = '*' THEN NULL ELSE w2 END AS w2, c1, c12, n
FROM (
  SELECT row_id, field2, decade, word AS w1, NULL AS w2, c AS c1, NULL::BIGINT AS c12, n
  FROM st_unigram_counts WHERE reason IS NULL
  UNION ALL
  SELECT row_id, field2, decade, w1, w2, NULL::BIGINT, c12, NULL::BIGINT
  FROM st_bigram_counts WHERE reason IS NULL
  UNION ALL
  SELECT row_id, field2, decade, w1, w2, c1, c12, n FROM st_first_joined WHERE reason IS NULL
)"""

# ---- stage jobs -------------------------------------------------------------

COUNT_DECADES_JOB_SQL = DECADE_TOTALS_SQL

COUNT_WORDS_JOB_SQL = UNIGRAM_COUNTS_SQL

COUNT_PAIRS_JOB_SQL = BIGRAM_COUNTS_SQL

_STORED_FIRST_JOIN = r"""
joined_first AS (
  SELECT p.decade, p.w1, p.w2, p.c12, coalesce(w.c, 0) AS c1, coalesce(t.n, 0) AS n
  FROM stored_pairs p
  LEFT JOIN stored_words w ON w.decade = p.decade AND w.word = p.w1
  LEFT JOIN stored_word_n t ON t.decade = p.decade
)"""

JOIN_FIRST_COUNTS_JOB_SQL = _with(_STAGES, _STORED_FIRST_JOIN) + """
SELECT decade, w1, w2, c12, c1, n FROM joined_first"""

_STORED_SECOND = r"""
stored_pair_counts AS (
  SELECT f.decade, f.w1, f.w2, f.c12, f.c1, coalesce(w.c, 0) AS c2, f.n
  FROM stored_first f LEFT JOIN stored_words w ON w.decade = f.decade AND w.word = f.w2
)"""

SCORE_STORED_PAIRS_JOB_SQL = _with(_STAGES, _STORED_SECOND,
                                   _stable_cte("stored_scored", "stored_pair_counts",
                                               "decade, w1, w2, c12, c1, c2, n")) + """
SELECT decade, w1, w2, llr FROM stored_scored"""

RANK_STORED_SCORES_JOB_SQL = _with(_STAGES) + _ranked(
    "(SELECT decade, w1, w2, CASE WHEN isnan(llr) OR llr = 'inf'::DOUBLE THEN 0.0 ELSE llr END AS llr "
    "FROM stored_scores)", "WHERE rnk <= 100")

_RESUMED = r"""
resumed AS (
  SELECT p.decade, p.w1, p.w2, p.c12, coalesce(a.c, 0) AS c1, coalesce(b.c, 0) AS c2, coalesce(t.n, 0) AS n
  FROM pairs p
  LEFT JOIN stored_words a ON a.decade = p.decade AND a.word = p.w1
  LEFT JOIN stored_words b ON b.decade = p.decade AND b.word = p.w2
  LEFT JOIN stored_word_n t ON t.decade = p.decade
)"""

RESUME_FROM_WORD_COUNTS_SQL = _with(_BASE, _STAGES, _RESUMED,
                                    _stable_cte("resumed_scores", "resumed", "decade, w1, w2")) + _ranked(
    "resumed_scores", "WHERE rnk <= 100")

_FROM_STORED = r"""
stored_sum_n AS (
  SELECT decade, CAST(sum(c) AS BIGINT) AS n FROM stored_words GROUP BY decade
),
from_stored AS (
  SELECT p.decade, p.w1, p.w2, p.c12, coalesce(a.c, 0) AS c1, coalesce(b.c, 0) AS c2, coalesce(t.n, 0) AS n
  FROM stored_pairs p
  LEFT JOIN stored_words a ON a.decade = p.decade AND a.word = p.w1
  LEFT JOIN stored_words b ON b.decade = p.decade AND b.word = p.w2
  LEFT JOIN stored_sum_n t ON t.decade = p.decade
)"""

COLLOCATIONS_FROM_STORED_COUNTS_SQL = _with(_STAGES, _FROM_STORED,
                                            _stable_cte("stored_final", "from_stored", "decade, w1, w2")) + _ranked(
    "stored_final", "WHERE rnk <= 100")

RESTART_AFTER_STOP_SQL = EXTRACT_COLLOCATIONS_SQL

APPROX_TOP_COLLOCATIONS_SQL = _with(_BASE, _SCORES, """
rounded AS (SELECT decade, w1, w2, round(llr, 9) AS llr FROM scores)""") + """
SELECT decade::INTEGER AS decade, rnk::INTEGER AS rank, w1, w2, llr
FROM (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY llr DESC, w1, w2) AS rnk FROM rounded)
WHERE rnk <= 100"""

# ---- ingest reports ---------------------------------------------------------

_ALL_PARSED = r"""
all_parsed AS (
  SELECT * FROM u_parsed UNION ALL SELECT * FROM b_parsed
)"""

CONVERT_CORPUS_TO_TABLES_SQL = _with(_PARSED, _ALL_PARSED) + """
SELECT "order", rec_id, source_file, landed_at, w1, w2, year, (year // 10)::INTEGER AS decade, occurrences
FROM all_parsed WHERE reason IS NULL"""

INGEST_QUALITY_REPORT_SQL = _with(_PARSED, _ALL_PARSED) + """
SELECT "order", source_file, count(*) AS records,
       count(*) FILTER (WHERE reason IS NULL) AS loaded,
       count(*) FILTER (WHERE reason = 'field_count') AS field_count,
       count(*) FILTER (WHERE reason = 'token_count') AS token_count,
       count(*) FILTER (WHERE reason = 'bad_year') AS bad_year,
       count(*) FILTER (WHERE reason = 'bad_count') AS bad_count,
       min(year) FILTER (WHERE reason IS NULL) AS min_year,
       max(year) FILTER (WHERE reason IS NULL) AS max_year,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM all_parsed GROUP BY "order", source_file"""

_LANDED = r"""
landed AS (
  SELECT 1 AS "order", rec_id, source_file, line, landed_at FROM unigram_lines
  UNION ALL
  SELECT 2 AS "order", rec_id, source_file, line, landed_at FROM bigram_lines
)"""

LATE_DELIVERY_REPORT_SQL = _with(_LANDED) + """
SELECT "order", source_file, count(*) AS records,
       count(*) FILTER (WHERE epoch_us(landed_at) - first_us > 3600000000) AS late_records,
       CAST((max(epoch_us(landed_at)) - min(first_us)) // 1000000 AS BIGINT) AS max_delay_seconds
FROM (SELECT *, min(epoch_us(landed_at)) OVER (PARTITION BY "order", source_file) AS first_us FROM landed)
GROUP BY "order", source_file"""

DROP_REDELIVERED_RECORDS_SQL = _with(_LANDED) + """
SELECT "order", rec_id, source_file, line, landed_at, copies FROM (
  SELECT *, row_number() OVER (PARTITION BY "order", source_file, line ORDER BY landed_at, rec_id) AS pick,
         count(*) OVER (PARTITION BY "order", source_file, line) AS copies
  FROM landed
) WHERE pick = 1"""

STOPWORD_HITS_SQL = _with(_PARSED, _STOP) + """
, hits AS (
  SELECT s.word AS entry, (u.year // 10)::INTEGER AS decade, count(*) AS records,
         CAST(sum(u.occurrences) AS BIGINT) AS occurrences
  FROM u_loaded u JOIN stop s ON lower(replace(u.word, ' ', '')) = s.word
  GROUP BY s.word, (u.year // 10)
)
SELECT entry, decade, records, occurrences FROM hits
UNION ALL
SELECT word, NULL::INTEGER, 0, 0 FROM stop WHERE word NOT IN (SELECT entry FROM hits)"""

# ---- analyses ---------------------------------------------------------------

_RANKED_ALL = r"""
ranked AS (
  SELECT decade, w1, w2, llr,
         row_number() OVER (PARTITION BY decade ORDER BY round(llr, 6) DESC, w1, w2) AS rank
  FROM scores
),
top AS (SELECT * FROM ranked WHERE rank <= 100)"""

_ANALYSIS = _with(_BASE, _SCORES, _RANKED_ALL)

COLLOCATIONS_FOR_WORDS_SQL = _ANALYSIS + """
SELECT decade::INTEGER AS decade, w1, w2, llr, rank::INTEGER AS rank FROM ranked
WHERE w1 IN (SELECT w1 FROM ranked WHERE rank = 1) OR w2 IN (SELECT w1 FROM ranked WHERE rank = 1)"""

COLLOCATION_TRENDS_SQL = _ANALYSIS + """
SELECT r.decade::INTEGER AS decade, r.w1, r.w2, p.c12, r.llr, r.rank::INTEGER AS rank,
       prev.rank::INTEGER AS prev_rank
FROM ranked r
JOIN (SELECT DISTINCT w1, w2 FROM top) t ON t.w1 = r.w1 AND t.w2 = r.w2
LEFT JOIN ranked prev ON prev.w1 = r.w1 AND prev.w2 = r.w2 AND prev.decade = r.decade - 1
LEFT JOIN pairs p ON p.decade = r.decade AND p.w1 = r.w1 AND p.w2 = r.w2"""

NEW_COLLOCATIONS_PER_DECADE_SQL = _ANALYSIS + """
SELECT t.decade::INTEGER AS decade, t.w1, t.w2, t.rank::INTEGER AS rank, t.llr FROM top t
WHERE NOT EXISTS (SELECT 1 FROM top b WHERE b.decade = t.decade - 1 AND b.w1 = t.w1 AND b.w2 = t.w2)"""

COLLOCATION_PERSISTENCE_SQL = _ANALYSIS + """
SELECT w1, w2, count(*) AS decades, min(decade)::INTEGER AS first_decade, max(decade)::INTEGER AS last_decade,
       min(rank)::INTEGER AS best_rank, arg_min(decade, rank * 100000 + decade)::INTEGER AS best_decade
FROM top GROUP BY w1, w2"""

DECADE_SUMMARY_SQL = _ANALYSIS + """
, pair_stats AS (
  SELECT s.decade, count(*) AS pairs, CAST(sum(s.c12) AS BIGINT) AS pair_occurrences,
         count(*) FILTER (WHERE s.llr > 0) AS positive_pairs, max(s.llr) AS max_llr
  FROM scores s GROUP BY s.decade
),
word_stats AS (SELECT decade, count(*) AS words FROM words GROUP BY decade),
all_decades AS (SELECT decade FROM totals UNION SELECT decade FROM pairs)
SELECT d.decade::INTEGER AS decade, coalesce(t.n, 0) AS n, coalesce(w.words, 0) AS words,
       coalesce(p.pairs, 0) AS pairs, coalesce(p.pair_occurrences, 0) AS pair_occurrences,
       coalesce(p.positive_pairs, 0) AS positive_pairs, p.max_llr
FROM all_decades d
LEFT JOIN totals t ON t.decade = d.decade
LEFT JOIN pair_stats p ON p.decade = d.decade
LEFT JOIN word_stats w ON w.decade = d.decade"""

TOP_WORDS_PER_DECADE_SQL = _with(_BASE) + """
SELECT decade::INTEGER AS decade, rnk::INTEGER AS rank, word, c, share FROM (
  SELECT w.decade, w.word, w.c, CASE WHEN t.n <> 0 THEN w.c::DOUBLE / t.n END AS share,
         row_number() OVER (PARTITION BY w.decade ORDER BY w.c DESC, w.word) AS rnk
  FROM words w JOIN totals t USING (decade)
) WHERE rnk <= 100"""

VOCABULARY_GROWTH_SQL = _with(_BASE) + """
, firsts AS (SELECT word, min(decade) AS decade FROM words GROUP BY word),
per AS (
  SELECT w.decade, count(*) AS words,
         (SELECT count(*) FROM firsts f WHERE f.decade = w.decade) AS new_words
  FROM words w GROUP BY w.decade
)
SELECT decade::INTEGER AS decade, words, new_words,
       CAST(sum(new_words) OVER (ORDER BY decade) AS BIGINT) AS cumulative
FROM per"""

JOIN_MISS_REPORT_SQL = _with(_BASE) + """
SELECT decade::INTEGER AS decade, w1, w2, c12,
       CASE WHEN NOT has1 AND NOT has2 THEN 'both' WHEN NOT has1 THEN 'w1' ELSE 'w2' END AS missing
FROM (
  SELECT p.*, EXISTS (SELECT 1 FROM words w WHERE w.decade = p.decade AND w.word = p.w1) AS has1,
              EXISTS (SELECT 1 FROM words w WHERE w.decade = p.decade AND w.word = p.w2) AS has2
  FROM pairs p
) WHERE NOT has1 OR NOT has2"""

INCONSISTENT_COUNTS_REPORT_SQL = _with(_BASE) + """
SELECT decade::INTEGER AS decade, w1, w2, c12, c1, c2, n,
       c12 > c1 AS over_c1, c12 > c2 AS over_c2, n - c1 - c2 + c12 < 0 AS negative_rest,
       c12 < 0 AS negative_c12
FROM pair_counts p
WHERE EXISTS (SELECT 1 FROM words w WHERE w.decade = p.decade AND w.word = p.w1)
  AND EXISTS (SELECT 1 FROM words w WHERE w.decade = p.decade AND w.word = p.w2)
  AND (c12 > c1 OR c12 > c2 OR n - c1 - c2 + c12 < 0 OR c12 < 0)"""

UNDERFLOW_REPORT_SQL = _with(_BASE, _SCORES, _PROBS, _DIRECT) + """
SELECT s.decade::INTEGER AS decade, s.w1, s.w2, s.c12, s.c1, s.c2, s.n, s.llr AS stable, d.llr AS direct
FROM scores s JOIN direct d USING (decade, w1, w2)
WHERE abs(s.llr - d.llr) > 1e-6 * greatest(1.0, s.llr)"""

ZIPF_FIT_PER_DECADE_SQL = _with(_BASE) + """
, ranked_words AS (
  SELECT decade, c, row_number() OVER (PARTITION BY decade ORDER BY c DESC, word) AS r
  FROM words WHERE c > 0
),
fit AS (
  SELECT decade, count(*) AS words, regr_slope(ln(c), ln(r)) AS slope,
         regr_intercept(ln(c), ln(r)) AS intercept, regr_r2(ln(c), ln(r)) AS r2,
         var_pop(ln(c)) AS vy
  FROM ranked_words GROUP BY decade
)
SELECT decade::INTEGER AS decade, words,
       CASE WHEN words < 2 THEN NULL WHEN vy = 0 THEN 0.0 ELSE slope END AS slope,
       CASE WHEN words < 2 THEN NULL ELSE intercept END AS intercept,
       CASE WHEN words < 2 OR vy = 0 THEN NULL ELSE r2 END AS r2
FROM fit"""

APPROX_FREQUENT_PAIRS_SQL = _with(_BASE) + """
, p_total AS (SELECT decade, sum(c12)::DOUBLE AS p FROM pairs WHERE c12 > 0 GROUP BY decade)
SELECT p.decade::INTEGER AS decade, p.w1, p.w2, p.c12::DOUBLE AS est_c12
FROM pairs p JOIN p_total t USING (decade)
WHERE p.c12::DOUBLE >= 0.001 * t.p"""


# ---- batch upserts and incremental runs ---------------------------------------

_BATCH = r"""
batch_u AS (
  SELECT u.* FROM u_kept u JOIN unigram_lines l USING (rec_id)
  WHERE l.landed_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
),
batch_b AS (
  SELECT b.* FROM b_kept b JOIN bigram_lines l USING (rec_id)
  WHERE l.landed_at >= TIMESTAMPTZ '2026-03-16 00:00:00+00'
)"""

MERGE_WORD_COUNTS_SQL = _with(_BASE, _STAGES, _BATCH) + """
, batch_words AS (SELECT decade, word, CAST(sum(occurrences) AS BIGINT) AS c FROM batch_u GROUP BY decade, word),
batch_n AS (SELECT decade, CAST(sum(occurrences) AS BIGINT) AS n FROM batch_u GROUP BY decade),
merged AS (
  SELECT coalesce(s.decade, b.decade) AS decade, coalesce(s.word, b.word) AS word,
         coalesce(s.c, 0) + coalesce(b.c, 0) AS c
  FROM stored_words s FULL OUTER JOIN batch_words b ON s.decade = b.decade AND s.word = b.word
),
merged_n AS (
  SELECT coalesce(s.decade, b.decade) AS decade, coalesce(s.n, 0) + coalesce(b.n, 0) AS n
  FROM stored_word_n s FULL OUTER JOIN batch_n b ON s.decade = b.decade
)
SELECT m.decade::INTEGER AS decade, m.word, m.c, coalesce(n.n, 0) AS n
FROM merged m LEFT JOIN merged_n n USING (decade)"""

MERGE_PAIR_COUNTS_SQL = _with(_BASE, _STAGES, _BATCH) + """
, batch_pairs AS (SELECT decade, w1, w2, CAST(sum(occurrences) AS BIGINT) AS c12 FROM batch_b GROUP BY decade, w1, w2)
SELECT coalesce(s.decade, b.decade)::INTEGER AS decade, coalesce(s.w1, b.w1) AS w1, coalesce(s.w2, b.w2) AS w2,
       coalesce(s.c12, 0) + coalesce(b.c12, 0) AS c12
FROM stored_pairs s FULL OUTER JOIN batch_pairs b ON s.decade = b.decade AND s.w1 = b.w1 AND s.w2 = b.w2"""

INCREMENTAL_COLLOCATIONS_SQL = EXTRACT_COLLOCATIONS_SQL

# The whole analysis over the records of all files but the worst of each table.
WITHDRAW_FILES_SQL = f"""
WITH worst AS (
  SELECT source_file FROM (
    SELECT "order", source_file, row_number() OVER (PARTITION BY "order" ORDER BY count(*) DESC, source_file) AS place
    FROM ({REJECTED_RECORDS_SQL}) GROUP BY "order", source_file
  ) WHERE place = 1
),
other_unigrams AS (SELECT * FROM unigram_lines WHERE source_file NOT IN (FROM worst)),
other_bigrams AS (SELECT * FROM bigram_lines WHERE source_file NOT IN (FROM worst))
SELECT * FROM ({EXTRACT_COLLOCATIONS_SQL.replace("FROM unigram_lines", "FROM other_unigrams").replace("FROM bigram_lines", "FROM other_bigrams")})"""


TOP_RANK_CHANGES_SQL = _with(_BASE, _SCORES, _PROBS, _DIRECT) + """
, paired AS (
  SELECT s.decade, s.w1, s.w2, s.llr AS stable_llr, d.llr AS direct_llr
  FROM scores s JOIN direct d USING (decade, w1, w2)
),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(stable_llr, 6) DESC, w1, w2) AS sr,
            row_number() OVER (PARTITION BY decade ORDER BY round(direct_llr, 6) DESC, w1, w2) AS dr
  FROM paired
)
SELECT decade::INTEGER AS decade, w1, w2,
       CASE WHEN sr <= 100 THEN sr END::INTEGER AS stable_rank,
       CASE WHEN dr <= 100 THEN dr END::INTEGER AS direct_rank, stable_llr, direct_llr
FROM ranked WHERE sr <= 100 OR dr <= 100"""

# ---- word usage and audits ------------------------------------------------------

DECADE_KEYWORDS_SQL = _with(_BASE, r"""
keyword_counts AS (
  SELECT w.decade, w.word, w.c AS c12, t.n AS c1,
         CAST(sum(w.c) OVER (PARTITION BY w.word) AS BIGINT) AS c2,
         (SELECT CAST(sum(n) AS BIGINT) FROM totals) AS n
  FROM words w JOIN totals t ON t.decade = w.decade
)""", _stable_cte("keywords", "keyword_counts", "decade, word, c12, c1, c2, n")) + """
SELECT decade::INTEGER AS decade, rnk::INTEGER AS rank, word, c12 AS c, c2 AS total, llr
FROM (SELECT *, row_number() OVER (PARTITION BY decade ORDER BY round(llr, 6) DESC, word) AS rnk
      FROM keywords WHERE round(llr, 6) > 0 AND c12::DOUBLE / c1 > c2::DOUBLE / n)
WHERE rnk <= 100"""

COLLOCATE_CHANGE_SQL = _with(_BASE, _SCORES, r"""
sides AS (
  SELECT decade, w1 AS word, w2 AS other, ln(1 + llr) AS weight FROM scores WHERE round(llr, 6) > 0
  UNION ALL
  SELECT decade, w2, w1, ln(1 + llr) FROM scores WHERE round(llr, 6) > 0
),
neighbours AS (
  SELECT decade, word, other, sum(weight) AS weight FROM sides GROUP BY ALL
),
lengths AS (
  SELECT decade, word, count(*) AS neighbours, sqrt(sum(weight * weight)) AS length FROM neighbours GROUP BY ALL
),
common AS (
  SELECT a.decade, a.word, count(*) AS kept, sum(a.weight * b.weight) AS dot
  FROM neighbours a JOIN neighbours b ON b.decade = a.decade - 1 AND b.word = a.word AND b.other = a.other
  GROUP BY ALL
)""") + """
SELECT a.decade::INTEGER AS decade, a.word, a.neighbours, coalesce(c.kept, 0) AS kept,
       coalesce(c.dot / (a.length * b.length), 0) AS similarity
FROM lengths a JOIN lengths b ON b.decade = a.decade - 1 AND b.word = a.word
LEFT JOIN common c ON c.decade = a.decade AND c.word = a.word"""

YEARLY_FREQUENCY_SQL = _with(_BASE, r"""
grams AS (
  SELECT 1 AS "order", word AS gram, year, CAST(sum(occurrences) AS BIGINT) AS occurrences FROM u_kept GROUP BY ALL
  UNION ALL
  SELECT 2, w1 || ' ' || w2, year, CAST(sum(occurrences) AS BIGINT) FROM b_kept GROUP BY ALL
),
years AS (
  SELECT "order", year, sum(occurrences) AS total FROM grams GROUP BY ALL HAVING sum(occurrences) > 0
),
shares AS (
  SELECT g.*, g.occurrences::DOUBLE / y.total::DOUBLE AS share FROM grams g JOIN years y USING ("order", year)
),
near_years AS (
  SELECT a."order", a.year, count(*) AS n
  FROM years a JOIN years b ON b."order" = a."order" AND abs(b.year - a.year) <= 3 GROUP BY ALL
),
near_shares AS (
  SELECT "order", gram, year, occurrences, share,
         sum(share) OVER (PARTITION BY "order", gram ORDER BY year RANGE BETWEEN 3 PRECEDING AND 3 FOLLOWING) AS near
  FROM shares
)""") + """
SELECT s."order", s.gram, s.year, s.occurrences, s.share, s.near / y.n AS smoothed
FROM near_shares s JOIN near_years y ON y."order" = s."order" AND y.year = s.year"""

AUDIT_STORED_COUNTS_SQL = _with(_BASE, _STAGES, r"""
stored_side AS (
  SELECT 'decade_totals' AS stage, decade, '' AS a, '' AS b, n AS k FROM stored_totals
  UNION ALL SELECT 'unigram_counts', decade, word, '', c FROM stored_words
  UNION ALL SELECT 'bigram_counts', decade, w1, w2, c12 FROM stored_pairs
),
corpus_side AS (
  SELECT 'decade_totals' AS stage, decade, '' AS a, '' AS b, n AS k FROM totals
  UNION ALL SELECT 'unigram_counts', decade, word, '', c FROM words
  UNION ALL SELECT 'bigram_counts', decade, w1, w2, c12 FROM pairs
)""") + """
SELECT stage, decade::INTEGER AS decade, count(*) FILTER (s.k = c.k) AS equal_keys,
       count(*) FILTER (s.k <> c.k) AS different_keys, count(*) FILTER (c.k IS NULL) AS stored_only,
       count(*) FILTER (s.k IS NULL) AS corpus_only, coalesce(sum(s.k), 0)::BIGINT AS stored_sum,
       coalesce(sum(c.k), 0)::BIGINT AS corpus_sum, count(*) = count(*) FILTER (s.k = c.k) AS reusable
FROM stored_side s FULL JOIN corpus_side c USING (stage, decade, a, b)
GROUP BY stage, decade"""

COLLOCATION_DICTIONARY_SQL = _with(_BASE, r"""
whole_words AS (SELECT word, sum(c)::BIGINT AS c FROM words GROUP BY word),
whole_pairs AS (
  SELECT p.w1, p.w2, p.c12, coalesce(a.c, 0) AS c1, coalesce(b.c, 0) AS c2,
         (SELECT sum(n)::BIGINT FROM totals) AS n
  FROM (SELECT w1, w2, sum(c12)::BIGINT AS c12 FROM pairs GROUP BY ALL) p
  LEFT JOIN whole_words a ON a.word = p.w1 LEFT JOIN whole_words b ON b.word = p.w2
)""", _stable_cte("whole_scores", "whole_pairs", "w1, w2, c12, c1, c2, n"), r"""
attracted AS (
  SELECT w1, w2, llr FROM whole_scores
  WHERE round(llr, 6) > 0 AND c12::HUGEINT * n > c1::HUGEINT * c2
),
companions AS (
  SELECT *, row_number() OVER (PARTITION BY word, side ORDER BY round(llr, 6) DESC, companion) AS rnk
  FROM (SELECT w1 AS word, 'after' AS side, w2 AS companion, llr, w1, w2 FROM attracted
        UNION ALL SELECT w2, 'before', w1, llr, w1, w2 FROM attracted)
),
peaks AS (
  SELECT w1, w2, decade FROM pairs JOIN totals t USING (decade) WHERE t.n > 0
  QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY c12::DOUBLE / t.n DESC, decade) = 1
),
long_records AS (
  SELECT string_split(regexp_replace(f[1], ' +$', ''), ' ') AS t, TRY_CAST(f[3] AS BIGINT) AS k, size
  FROM (SELECT 3 AS size, string_split(regexp_replace(line, '\t+$', ''), chr(9)) AS f FROM trigram_lines
        UNION ALL SELECT 4, string_split(regexp_replace(line, '\t+$', ''), chr(9)) FROM fourgram_lines)
  WHERE len(f) = 5 AND regexp_full_match(f[2], '[+-]?[0-9]+') AND TRY_CAST(f[2] AS INTEGER) IS NOT NULL
    AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
),
phrases AS (SELECT t, size, sum(k) AS k FROM long_records WHERE len(t) = size GROUP BY ALL),
examples AS (
  SELECT w1, w2, text FROM (
    SELECT t[i] AS w1, t[i + 1] AS w2, array_to_string(t, ' ') AS text, size, k
    FROM phrases, range(1, 4) r(i) WHERE i < size)
  QUALIFY row_number() OVER (PARTITION BY w1, w2 ORDER BY size DESC, k DESC, text) = 1
)""") + """
SELECT c.word, c.side, c.rnk::INTEGER AS rank, c.companion, c.llr, p.decade::INTEGER AS peak_decade, e.text AS example
FROM companions c LEFT JOIN peaks p ON p.w1 = c.w1 AND p.w2 = c.w2 LEFT JOIN examples e ON e.w1 = c.w1 AND e.w2 = c.w2
WHERE c.rnk <= 20"""

"""Schemas of the record, stage and result tables.

Record tables hold each delivered text line unparsed.  Stage tables are the
tab-separated files passed between the stage jobs of the collocation
analysis; their layouts are fixed by position.
"""

from __future__ import annotations

# Raw landing tables: one delivered text line per row.
RECORD_LINES = "rec_id bigint, source_file string, line string, landed_at timestamp"
STOPWORD_LINES = "line_no int, line string"
STAGE_LINES = "row_id bigint, stage string, part_file string, line string"

# Typed records after parsing.
UNIGRAMS = "rec_id bigint, word string, year int, occurrences bigint"
BIGRAMS = "rec_id bigint, w1 string, w2 string, year int, occurrences bigint"
REJECTED = "order int, rec_id bigint, source_file string, line string, reason string"
CORPUS = ("order int, rec_id bigint, source_file string, landed_at timestamp, w1 string, "
          "w2 string, year int, decade int, occurrences bigint")

# Counted and scored tables.
DECADE_TOTALS = "decade int, n bigint"
UNIGRAM_COUNTS = "decade int, word string, c bigint, n bigint"
BIGRAM_COUNTS = "decade int, w1 string, w2 string, c12 bigint"
FIRST_JOINED = "decade int, w1 string, w2 string, c12 bigint, c1 bigint, n bigint"
PAIR_COUNTS = "decade int, w1 string, w2 string, c12 bigint, c1 bigint, c2 bigint, n bigint"
SCORES = "decade int, w1 string, w2 string, llr double"
COLLOCATIONS = "decade int, rank int, w1 string, w2 string, llr double"

# Names of the stages written between jobs, in pipeline order.
STAGE_NAMES = ("decade_totals", "unigram_counts", "bigram_counts", "first_joined", "scores")

# Text layout of each stage line, field by field (tab separated).
#   decade_totals   decade n
#   unigram_counts  word * decade n c 1
#   bigram_counts   w1 w2 decade 0 0 c12
#   first_joined    w1 w2 decade c1 c12 n
#   scores          w1 w2 decade llr, followed by a trailing tab
STAGE_FIELD_COUNTS = {
    "decade_totals": 2,
    "unigram_counts": 6,
    "bigram_counts": 6,
    "first_joined": 6,
    "scores": 4,
}

# The marker that stands in the second field of a word-count stage line.
UNIGRAM_MARKER = "*"

# Number of pairs per decade kept in the published report.
DEFAULT_TOP_K = 100

# Shortest word, in code points after removing spaces, that counts as a word.
DEFAULT_MIN_LENGTH = 2

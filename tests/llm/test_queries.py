"""Digests and counts of the stored-table queries against plain versions, and on empty tables."""

import os
import zlib
from hashlib import sha256

import numpy as np
import pytest
import sentencepiece
from tokenizers import Tokenizer

from collospark.llm import queries
from collospark.llm.personal_data import KINDS, find_spans
from tests.llm.texts import ODD, documents, random_texts

SHARED = "This very line is found in several documents"
# Made-up personal data.
TEXTS = ODD + random_texts(20) + [f"{SHARED}\nfirst", f"second\n\t{SHARED.upper()} \n", "a@b.org or 10.0.0.1, +1 (201) 555-0100"]
BASE = KINDS[:4]


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    documents(spark, TEXTS).write.parquet(f"{path}/documents.parquet")
    return path


def test_personal_data(spark, folder):
    for row in queries.personal_data(spark, folder).collect():
        spans = [s[:3] for s in find_spans(TEXTS[row.doc_id])]
        base = [s for s in spans if s[0] in BASE]
        counts = [sum(s[0] == kind for s in spans) for kind in BASE]
        joined = [",".join(":".join(map(str, s)) for s in found) for found in (base, spans)]
        assert list(row) == [row.doc_id, *counts, digest(joined[0]), joined[1]]


def test_token_id_files(spark, folder):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], queries.WORD_TOKENIZER))
    rows = sorted(queries.token_id_files(spark, folder).collect())
    assert [r.doc_id for r in rows] == list(range(len(TEXTS)))
    start = 0
    for row, text in zip(rows, TEXTS):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, queries.END_ID]
        assert tuple(row)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_piece_round_trip(spark, folder):
    model = sentencepiece.SentencePieceProcessor(os.path.join(os.environ["TOKENIZER_DIR"], queries.PIECE_MODEL))
    rows = queries.piece_round_trip(spark, folder).collect()
    assert len(rows) == len(TEXTS)
    for row in rows:
        ids = model.encode(TEXTS[row.doc_id] or "")
        assert tuple(row)[1:] == (len(ids), digest(",".join(map(str, ids))), digest(model.decode(ids)))


def test_shared_line_removal(spark, folder):
    blank = " \t\n\x0b\x0c\r"
    split = [(text or "").split("\n") for text in TEXTS]
    keys = [["".join(c.lower() if c < "\x80" else c for c in line.strip(blank)) for line in lines] for lines in split]
    first = {key: number for number in reversed(range(len(keys))) for key in keys[number]}
    rows = queries.shared_line_removal(spark, folder).collect()
    assert len(rows) == len(TEXTS) and sum(r.n_dropped for r in rows) > 0
    for row in rows:
        n = row.doc_id
        kept = [line for line, key in zip(split[n], keys[n]) if len(key) < 10 or first[key] == n]
        assert tuple(row)[1:] == (len(split[n]), len(split[n]) - len(kept), digest("\n".join(kept)))


def test_empty_tables(spark, tmp_path):
    documents(spark, ["x"]).limit(0).write.parquet(f"{tmp_path}/documents.parquet")
    for query in (queries.personal_data, queries.token_id_files, queries.piece_round_trip, queries.shared_line_removal):
        assert query(spark, str(tmp_path)).count() == 0

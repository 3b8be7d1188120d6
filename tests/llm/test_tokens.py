"""Token counts, token files and SentencePiece coding against the tokenizer libraries."""

import os
import random
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from tokenizers import Tokenizer

from collospark.llm.sentence_pieces import Decoder, Pieces, decode_pieces, encode_pieces, read_model
from collospark.llm.token_files import BLOCK_IDS, pack, read_token_files, unpack, write_token_files
from collospark.llm.word_tokens import WordIds, read_tokenizer, token_counts
from collospark.session import new_work_dir
from tests.llm.texts import ODD, documents, random_texts

WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
PIECES = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
TEXTS = ODD + random_texts(60)


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(WORDS)


@pytest.fixture(scope="module")
def pieces():
    return Pieces(read_model(PIECES))


@pytest.fixture(scope="module")
def decoder():
    return Decoder(read_model(PIECES))


def test_counts_equal_the_library(spark, tokenizer):
    rows = token_counts(documents(spark, TEXTS), WORDS, limit=100).collect()
    for row in rows:
        text = TEXTS[row.doc_id] or ""
        n_tokens = len(tokenizer.encode(text, add_special_tokens=False).ids)
        assert row[1:] == (len(text.encode()), n_tokens, n_tokens > 100)


def test_whole_tokens_are_proven_by_encoding(tokenizer):
    words = WordIds(read_tokenizer(WORDS))
    for word in random.Random(1).sample(sorted(words.whole), 300):
        ids = [t.id for t in tokenizer.model.tokenize(word)]
        assert np.frombuffer(words.whole[word], "<u4").tolist() == ids and len(ids) == 1


def test_tokenizers_without_word_ends_are_refused():
    with pytest.raises(ValueError, match="word-end"):
        WordIds(read_tokenizer(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")))


@pytest.mark.parametrize("count", [0, 1, BLOCK_IDS, BLOCK_IDS + 3])
def test_byte_planes_round_trip(count):
    ids = np.random.default_rng(count).integers(0, 2**32, count, np.uint32).tobytes()
    assert unpack(pack(ids)) == ids


def test_token_files_hold_all_ids_in_document_order(spark, tokenizer):
    ids = [5, None, 3, 3] + [100 - i for i in range(len(TEXTS) - 4)]
    path = new_work_dir(spark, "test-tokens")
    write_token_files(documents(spark, TEXTS, ids), path, WORDS, end_id=1)
    rows = read_token_files(spark, path).orderBy("start").collect()
    assert [r.doc_id for r in rows] == [None, *sorted(i for i in ids if i is not None)]
    start = 0
    for row in rows:
        assert row.start == start
        start += len(row.ids) // 4
    expected = {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in zip(ids, TEXTS) if i != 3}
    assert all(np.frombuffer(r.ids, "<u4").tolist() == expected[r.doc_id] for r in rows if r.doc_id != 3)


def test_empty_tables(spark):
    empty = documents(spark, [])
    path = new_work_dir(spark, "test-no-tokens")
    write_token_files(empty, path, WORDS, end_id=None)
    assert read_token_files(spark, path).count() == 0
    assert token_counts(empty, WORDS).count() == 0


def test_pieces_equal_the_library(pieces, decoder):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    pick = random.Random(2)
    made = ["".join(pick.choices("aAbe tT\n ▁.,'é中😀\t01\x00İß<s></s>thing", k=pick.randint(0, 30))) for _ in range(3000)]
    for text in [t or "" for t in TEXTS] + made:
        ids = pieces.encode(text).tolist()
        assert ids == library.encode(text)
        assert decoder.decode(ids) == library.decode(ids)


def test_any_ids_decode_as_in_the_library(decoder):
    library = sentencepiece.SentencePieceProcessor(model_file=PIECES)
    pick = random.Random(3)
    for _ in range(2000):
        ids = [pick.randrange(3, 300) if pick.random() < 0.6 else pick.randrange(3, 32000) for _ in range(8)]
        assert decoder.decode(ids) == library.decode(ids)


def test_coding_columns(spark):
    docs = documents(spark, TEXTS)
    encoded = docs.select("doc_id", encode_pieces(spark, docs.text, PIECES).alias("ids"))
    rows = encoded.select("doc_id", "ids", decode_pieces(spark, encoded.ids, PIECES).alias("back")).collect()
    assert all(row.back == (TEXTS[row.doc_id] or "").replace("▁", " ") for row in rows)
    assert len(rows) == len(TEXTS)


def test_decoding_a_batch_takes_little_more_than_its_texts(decoder):
    ids = np.random.default_rng(1).integers(300, 32000, 10_000 * 500, np.int32)
    batch = pa.ListArray.from_arrays(pa.array(np.arange(0, len(ids) + 1, 500, np.int32)), pa.array(ids))
    tracemalloc.start()
    size = sum(map(len, decoder.decode_arrays(batch)))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert size > len(ids) and peak < 4 * 1024 * 1024


def test_remembered_words_stay_within_their_memory():
    pieces = Pieces(read_model(PIECES))
    pieces.room = 20_000
    words = [f"▁{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in ("ing", "tion", "able", "ed", "er", "s")]
    found = [pieces[w] for w in words]
    assert len(pieces) < len(words) and [pieces[w] for w in words] == found


def test_no_texts_no_ids(spark):
    docs = documents(spark, [])
    encoded = docs.select(encode_pieces(spark, docs.text, PIECES).alias("ids"))
    assert encoded.select(decode_pieces(spark, encoded.ids, PIECES)).count() == 0

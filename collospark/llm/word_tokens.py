"""Token ids of texts by the whole-token shortcut.

Works with ``tokenizers`` files whose BPE model marks word ends and whose
pre-tokens hold no white space.  Most words of a text are themselves one
vocabulary entry.  Which entries encode alone as exactly one token is proven
once, by encoding each; pre-tokens found in that table need no merging, and
only the rest go through the model's merges.

Results equal ``Tokenizer.encode(text, add_special_tokens=False)`` without
truncation or padding; strings of special tokens inside a text are treated as
the library treats them.
"""

from __future__ import annotations

import json
import string
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from collospark.llm.workers import kept

# Words kept per worker with their ids; further words are encoded each time.
KEPT_WORDS = 800_000
KEPT_LENGTH = 48
MARKS = ".,;:!?"


def prove_whole_tokens(tokenizer: Tokenizer) -> dict[str, int]:
    """Vocabulary strings that encode alone as one token, with that token's id."""
    suffix = json.loads(tokenizer.to_str())["model"].get("end_of_word_suffix")
    if not suffix:
        raise ValueError("the whole-token shortcut needs a BPE model with a word-end suffix")
    found = {}
    for entry, token_id in tokenizer.get_vocab(with_added_tokens=False).items():
        word = entry.removesuffix(suffix)
        if word and word != entry and [t.id for t in tokenizer.model.tokenize(word)] == [token_id]:
            found[word] = token_id
    return found


class WordIds(dict):
    """Ids of white-space-separated words, as little-endian unsigned 32-bit integers."""

    def __init__(self, tokenizer_json: str):
        super().__init__({"": b""})
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.whole = {word: struct.pack("<I", i) for word, i in prove_whole_tokens(self.tokenizer).items()}
        # ASCII letters are only lower-cased and part from the marks behind them.
        text = self.tokenizer.normalizer.normalize_str(string.ascii_letters + MARKS)
        found = [p for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]
        self.plain_letters = found == [string.ascii_letters.lower(), MARKS]
        self.special = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        letters = word.rstrip(MARKS) if self.plain_letters and word.isascii() else ""
        if not letters.isalpha():
            text = self.tokenizer.normalizer.normalize_str(word)
            out = b"".join([self.pre_token(p) for p, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)])
        elif letters == word:
            out = self.pre_token(word.lower())
        else:
            out = self[letters] + self.pre_token(word[len(letters):])
        if len(self) < KEPT_WORDS and len(word) <= KEPT_LENGTH:
            self[word] = out
        return out

    def pre_token(self, pre_token: str) -> bytes:
        whole = self.whole.get(pre_token)
        if whole is not None:
            return whole
        ids = [t.id for t in self.tokenizer.model.tokenize(pre_token)]
        return struct.pack(f"<{len(ids)}I", *ids)

    def encode(self, text: str | None) -> bytes:
        """Ids of a whole text; a null text has none."""
        if not text:
            return b""
        if any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        words = text.replace("\n", " ").replace("\t", " ").replace("\r", " ").split(" ")
        return b"".join(map(self.__getitem__, words))


def read_tokenizer(path: str) -> str:
    """The text of a tokenizer file; it is sent to the workers, which need no copy of the file."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def count_tokens(spark: SparkSession, text: Column, tokenizer_file: str) -> Column:
    """Number of tokens of each whole text (long); 0 for null and empty texts."""
    shared = spark.sparkContext.broadcast(read_tokenizer(tokenizer_file))

    @F.arrow_udf("long")
    def tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        words = kept(("word ids", hash(shared.value)), lambda: WordIds(shared.value))
        for texts in batches:
            yield pa.array([len(words.encode(t.as_py())) // 4 for t in texts], pa.int64())

    return tokens(text)


def token_counts(docs: DataFrame, tokenizer_file: str, limit: int = 2048) -> DataFrame:
    """Size of every document: doc_id, n_bytes (UTF-8), n_tokens and whether n_tokens exceeds ``limit``.

    One row per input row, repeated rows included; null texts count as empty.
    """
    n_tokens = count_tokens(docs.sparkSession, F.col("text"), tokenizer_file)
    return (docs.select("doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
                        n_tokens.alias("n_tokens"))
            .withColumn("over_limit", F.col("n_tokens") > limit))

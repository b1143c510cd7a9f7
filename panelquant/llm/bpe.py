"""BPE encoding and decoding with an automaton compiled from the merge list.

A state is the token read last; an arc labelled ``t`` leaves state ``s`` when
``t`` may follow ``s`` in an encoding.  Merges are applied one after the other:
merging (u, v) cuts the arc from u to v and adds a token that inherits the arcs
into u and the arcs out of v.  Exactly one path through the final automaton
spells a word, and its labels are the word's tokens.  The full table has an
entry for every pair of tokens, so entries are derived from the merges when a
word first reaches them, then kept.
"""

from __future__ import annotations

import json
import os
import unicodedata
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelquant.llm.common import in_arrow, read_text_table, text_batches

# Words and table entries a task keeps; both are derived again after a reset.
KEPT_WORDS = 200_000
KEPT_ARCS = 200_000
# Tokens decoded at once in a task.
DECODED_AT_ONCE = 2_000_000
# Stands for the end-of-word suffix while a word is read, so a cut suffix never looks like text.
END = ""


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte: itself if printable in Latin-1, else the next one from U+0100."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


class TokenAutomaton:
    """Encodes pre-split words along the arcs of the merge automaton."""

    def __init__(self, vocab: dict[str, int], merges: list[list[str]], suffix: str):
        mark = lambda t: t[:-len(suffix)] + END if suffix and t.endswith(suffix) and t != suffix else t
        self.ids = {mark(t): i for t, i in vocab.items()}
        self.end = END if suffix else ""
        self.longest = max(map(len, self.ids))
        self.size = max(vocab.values()) + 1
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, int] = {}
        self.cut: dict[int, int] = {}
        for time, (u, v) in enumerate(merges, 1):
            left, right, made = vocab[u], vocab[v], vocab[u.removesuffix(suffix) + v if suffix else u + v]
            self.parts[made], self.born[made], self.cut[left * self.size + right] = (left, right), time, time
        self.arcs: dict[int, bool] = {}

    def follows(self, x: int, y: int) -> bool:
        """Whether the final automaton has an arc labelled ``y`` out of state ``x``."""
        entry = x * self.size + y
        known = self.arcs.get(entry)
        if known is None:
            if len(self.arcs) >= KEPT_ARCS:
                self.arcs.clear()
            known = self.arcs[entry] = self._arc_at(x, y, len(self.parts))
        return known

    def _arc_at(self, x: int, y: int, time: int) -> bool:
        """The arc after the first ``time`` merges, traced back to the merge that made or cut it."""
        while True:
            if self.cut.get(x * self.size + y, time + 1) <= time:
                return False
            made_x, made_y = self.born.get(x, 0), self.born.get(y, 0)
            if not made_x and not made_y:
                return True
            if made_y > made_x:
                u, v = self.parts[y]
                if x == u == v:  # in a run of one token, pairs are merged from the left
                    return False
                y = u
            elif made_x > made_y:
                x = self.parts[x][1]
            else:
                y, x = self.parts[x]
            time = max(made_x, made_y) - 1

    def encode(self, word: str) -> list[int]:
        """Token ids of a word given in byte letters."""
        word += self.end
        size, at, last, tokens, steps, dead = len(word), 0, -1, [], [], set()
        length = min(self.longest, size)
        while at < size:
            while length:
                token = self.ids.get(word[at:at + length])
                if token is not None and (last < 0 or self.follows(last, token)) and (at + length, token) not in dead:
                    break
                length -= 1
            if length:
                steps.append((at, last, length))
                tokens.append(token)
                at, last = at + length, token
                length = min(self.longest, size - at)
            else:
                dead.add((at, last))
                at, last, length = steps.pop()
                tokens.pop()
                length -= 1
        return tokens


class Tokenizer(dict):
    """A tokenizer file's normaliser, word split and automaton; as a dict, the packed ids of the words met so far."""

    def __init__(self, spec: str):
        super().__init__()
        parts = json.loads(spec)
        model = parts["model"]
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.automaton = TokenAutomaton(model["vocab"], model["merges"], model["end_of_word_suffix"] or "")
        self.letters = byte_letters()
        self.split = regex.compile(parts["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.apart = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def __missing__(self, word: str) -> bytes:
        if word in self.special:
            ids = [self.special[word]]
        else:
            ids = self.automaton.encode("".join([self.letters[b] for b in word.encode()]))
        if len(self) >= KEPT_WORDS:
            self.clear()
        packed = self[word] = np.array(ids, np.int32).tobytes()
        return packed

    def words(self, text: str) -> list[str]:
        """Normalised words, with special tokens kept whole."""
        if self.apart and self.apart.search(text):
            found = []
            for i, part in enumerate(self.apart.split(text)):
                found += [part] if i % 2 else self._plain_words(part)
            return found
        return self._plain_words(text)

    def _plain_words(self, text: str) -> list[str]:
        # Letters are lower-cased one by one, so a final sigma is like any other.
        return self.split.findall(unicodedata.normalize("NFC", text).replace("Σ", "σ").lower())

    def encode(self, text: str) -> bytes:
        """The text's ids as packed 32-bit integers."""
        return b"".join(map(self.__getitem__, self.words(text)))


def arc_labels(spec: str) -> pa.Array:
    """The text of every token id in a tokenizer file."""
    parts = json.loads(spec)
    labels = {i: t for t, i in parts["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parts["added_tokens"]}
    return pa.array([labels.get(i, "") for i in range(max(labels) + 1)])


_LOADED: dict[int, Tokenizer] = {}


def _tokenizer(spec) -> Tokenizer:
    """The tokenizer of a broadcast file, compiled once per Python worker."""
    if hash(spec.value) not in _LOADED:
        _LOADED.clear()
        _LOADED[hash(spec.value)] = Tokenizer(spec.value)
    return _LOADED[hash(spec.value)]


def _broadcast_file(spark: SparkSession, tokenizer_file: str):
    with open(tokenizer_file, encoding="utf-8") as f:
        return spark.sparkContext.broadcast(f.read())


def encode(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(doc_id, token_ids) per row; a null or empty text has no tokens.

    ``tokenizer_file`` is a byte-level BPE definition in the ``tokenizers``
    JSON format, read on the driver.  No tokens are added to the text's own.
    """
    spec = _broadcast_file(docs.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(spec)
        for batch in text_batches(batches):
            packed = [tokenizer.encode(x or "") for x in batch.column("text").to_pylist()]
            offsets = np.cumsum([0, *(len(x) // 4 for x in packed)], dtype=np.int32)
            ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), np.int32)))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], ["doc_id", "token_ids"])

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    return in_arrow(rows, run, "doc_id long, token_ids array<int>")


def decode(tokens: DataFrame, tokenizer_file: str) -> DataFrame:
    """``tokens`` (doc_id, token_ids) with the text of their arc labels, joined by spaces as the file has no decoder."""
    spec = _broadcast_file(tokens.sparkSession, tokenizer_file)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels = arc_labels(spec.value)
        for part in text_batches(batches, "token_ids", DECODED_AT_ONCE):
            ids = part.column("token_ids")
            offsets = pc.subtract(ids.offsets, ids.offsets[0])
            spelled = pa.ListArray.from_arrays(offsets, labels.take(ids.flatten()))
            text = pc.binary_join(spelled, " ")
            yield pa.RecordBatch.from_arrays([part.column("doc_id"), ids, text], ["doc_id", "token_ids", "decoded"])

    return in_arrow(tokens.select("doc_id", "token_ids"), run, "doc_id long, token_ids array<int>, decoded string")


def document_tokens(spark: SparkSession, root: str, tokenizer_file: str | None = None) -> DataFrame:
    """Token count and digests of the ids and the decoded text of every document.

    The tokenizer defaults to ``word_bpe_49k.json`` in the folder that the
    environment variable TOKENIZER_DIR names.
    """
    path = tokenizer_file or default_tokenizer_file()
    return token_digests(decode(encode(read_text_table(spark, root, "documents"), path), path))


def default_tokenizer_file() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_digests(decoded: DataFrame) -> DataFrame:
    return decoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))

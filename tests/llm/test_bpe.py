"""BPE encoding and decoding against the tokenizers library."""

from __future__ import annotations

import hashlib
import random

import pytest
from tokenizers import Tokenizer as Library

from panelquant.llm.bpe import Tokenizer, TokenAutomaton, decode, default_tokenizer_file, encode, token_digests

# Made-up texts: odd letters, runs, white space and special tokens.
LETTERS = "aaabbeeiinnoottsssrrhh  '''!!??<>/w|.,-0123 ΣσςİıßéÉéñẞﬁ漢字한กุ😀‍　\x1c\x85\n\t~^_=+KſȺ²½Ⅷ"


def texts():
    rng = random.Random(3)
    made = ["".join(rng.choice(LETTERS) for _ in range(rng.choice([1, 6, 70]))) for _ in range(2000)]
    runs = [c * n for c in ("a", "an", "!", "=", "é") for n in (1, 2, 3, 7, 31, 200)]
    return [*made, *runs, "", "x<|endoftext|>Y <|startoftext|>", "</w> e</w>", "long words " * 20000, "b" * 50000]


@pytest.fixture(scope="module")
def library():
    return Library.from_file(default_tokenizer_file())


def test_round_trip_matches_library(spark, library):
    rows = [*enumerate(texts()), (None, None), (7, "again"), (7, "again")]
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, token_ids string")
    found = decode(encode(docs, default_tokenizer_file()), default_tokenizer_file())
    got = sorted(map(tuple, found.select("doc_id", "token_ids", "decoded").collect()), key=str)
    ids = [library.encode(t or "", add_special_tokens=False).ids for _, t in rows]
    want = [(i, x, library.decode(x, skip_special_tokens=False)) for (i, _), x in zip(rows, ids)]
    assert got == sorted(want, key=str)


def test_digests(spark):
    tokens = spark.createDataFrame([(1, [5, 60], "a b"), (2, [], "")], "doc_id long, token_ids array<int>, decoded string")
    sha = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert sorted(map(tuple, token_digests(tokens).collect())) == [(1, 2, sha("5 60"), sha("a b")), (2, 0, sha(""), sha(""))]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert decode(encode(docs, default_tokenizer_file()), default_tokenizer_file()).count() == 0


def test_automaton_applies_merges_in_order():
    merges = [["a", "a"], ["b", "c"], ["a", "b"], ["aa", "bc"], ["aa", "aa"], ["ab", "ab"]]
    vocab = {t: i for i, t in enumerate(["a", "b", "c", *(u + v for u, v in merges)])}
    automaton, names = TokenAutomaton(vocab, merges, ""), list(vocab)

    def merged(word):
        tokens = list(word)
        for u, v in merges:
            i = 0
            while i < len(tokens) - 1:
                if tokens[i:i + 2] == [u, v]:
                    tokens[i:i + 2] = [u + v]
                i += 1
        return tokens

    rng = random.Random(4)
    for _ in range(3000):
        word = "".join(rng.choice("aabbc") for _ in range(rng.randrange(1, 14)))
        assert [names[i] for i in automaton.encode(word)] == merged(word)


def test_special_tokens_stay_whole():
    with open(default_tokenizer_file(), encoding="utf-8") as f:
        tokenizer = Tokenizer(f.read())
    assert tokenizer.words("Hi<|endoftext|>yo") == ["hi", "<|endoftext|>", "yo"]

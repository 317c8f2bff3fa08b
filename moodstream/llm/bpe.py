"""Byte-pair encoding by backtracking over the longest token matches.

An Aho-Corasick automaton finds every vocabulary token inside a word.  The
encoder takes the longest token at each place, provided that the merges
would really leave it beside the token before it; a dead end gives the last
token back and takes a shorter one.  The result equals that of applying the
merges one by one, in time linear in the word.

Decoding copies each token's bytes out of one buffer through an offset table.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from moodstream.llm.shared import text_of
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: Unicode white space; str.split() also splits at \\x1c to \\x1f.
_BLANK = re.compile("[\t-\r \x85\xa0  -     　]+")
_NOT_BLANK = re.compile("[\x1c-\x1f]")
#: Ends a word inside the automaton; no byte is written with it.
_END = "\n"
#: Encoded words that one worker remembers.
_REMEMBERED = 700_000


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in a byte-level vocabulary:
    visible Latin-1 characters for themselves, the rest from U+0100 on."""
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return [chr(b if b in visible else next(spare)) for b in range(256)]


class WordBpe(dict):
    """Maps a blank-free piece of text to its token ids (uint32 bytes)."""

    def __init__(self, path: str) -> None:
        super().__init__()
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocab: dict[str, int] = spec["model"]["vocab"]
        suffix = spec["model"]["end_of_word_suffix"]
        pre = spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"]
        self.pieces = regex.compile(pre)
        self.specials = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.special = re.compile("|".join(map(re.escape, self.specials)) or "(?!)")
        self.letters = {b: letter for b, letter in enumerate(_byte_letters())}
        self.halves = {i: (i, i) for i in vocab.values()}
        self.merged: dict[tuple[int, int], int] = {}
        for left, right in spec["model"]["merges"]:
            pair = vocab[left], vocab[right]
            token = vocab[left + right]
            if pair not in self.merged:
                self.merged[pair] = token
            if self.halves[token] == (token, token):
                self.halves[token] = pair
        self.fits: dict[int, bool] = {}
        self.automaton = ahocorasick.Automaton()
        self.sizes: dict[int, int] = {}
        for token, i in vocab.items():
            ends = token.endswith(suffix) and token != suffix
            key = token[:-len(suffix)] + _END if ends else token
            self.automaton.add_word(key, (len(key), i))
            self.sizes[i] = len(key)
        self.automaton.make_automaton()
        # The next shorter token that a token begins with.
        keys = {key: i for key, (_, i) in self.automaton.items()}
        self.shorter = {i: next((keys[key[:n]] for n in range(len(key) - 1, 0, -1) if key[:n] in keys), -1)
                        for key, i in keys.items()}
        names = {i: t for t, i in [*vocab.items(), *self.specials.items()]}
        written = [names.get(i, "").encode() + b" " for i in range(max(names) + 1)]
        self.offsets = np.concatenate([[0], np.cumsum([len(t) for t in written])])
        self.buffer = np.frombuffer(b"".join(written), np.uint8)

    def adjacent(self, left: int, right: int) -> bool:
        """Whether the merges leave these two tokens side by side.

        Takes both apart again, latest merge first.  They would have joined
        if tokens that meet at the border merge before either side grew.
        """
        pair = left << 32 | right
        known = self.fits.get(pair)
        if known is not None:
            return known
        a, b, limit, fits = left, right, 1 << 40, None
        while fits is None:
            if self.merged.get((a, b), 1 << 40) < limit:
                fits = False
                break
            inner_a, inner_b = self.halves[a][1], self.halves[b][0]
            if inner_a == a and inner_b == b:
                fits = True
            elif inner_b == b or (inner_a != a and a > b):
                limit, a = a, inner_a
            else:
                limit, b = b + 1, inner_b
        if len(self.fits) > 4 * _REMEMBERED:
            self.fits.clear()
        self.fits[pair] = fits
        return fits

    def encode_word(self, word: str) -> list[int]:
        """Token ids of one word."""
        text = "".join([self.letters[b] for b in word.encode()]) + _END
        size = len(text)
        longest = [-1] * size
        for last, (length, token) in self.automaton.iter(text):
            longest[last - length + 1] = token  # ends only grow
        path: list[int] = []
        place, token, dead = 0, longest[0], set()
        while place < size:
            while token >= 0 and (place + self.sizes[token] in dead
                                  or path and not self.adjacent(path[-1], token)):
                token = self.shorter[token]
            if token >= 0:
                path.append(token)
                place += self.sizes[token]
                token = longest[place] if place < size else -1
            else:
                dead.add(place)
                last_token = path.pop()
                place -= self.sizes[last_token]
                token = self.shorter[last_token]
        return path

    def __missing__(self, piece: str) -> bytes:
        # A piece of letters only is one word of the split pattern.
        words = [piece] if piece.isalpha() else self.pieces.findall(piece)
        ids = [i for word in words for i in self.encode_word(word)]
        if len(self) > _REMEMBERED:
            self.clear()
        self[piece] = found = pack(f"<{len(ids)}I", *ids)
        return found

    def _plain(self, text: str) -> bytes:
        if not text.isascii():
            # One letter at a time: a final sigma is no special case here.
            text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
        text = text.lower()
        words = _BLANK.split(text) if _NOT_BLANK.search(text) else text.split()
        return b"".join(map(self.__getitem__, words))

    def encode(self, text: str) -> bytes:
        """Token ids of a text as little-endian unsigned 32-bit integers."""
        out, at = [], 0
        for found in self.special.finditer(text):
            out += self._plain(text[at:found.start()]), np.array(self.specials[found[0]], "<u4").tobytes()
            at = found.end()
        return b"".join([*out, self._plain(text[at:])])

    def decode(self, ids: bytes) -> str:
        """The tokens as text, with a space between them."""
        tokens = np.frombuffer(ids, "<u4").astype(np.int64)
        if not len(tokens):
            return ""
        start, size = self.offsets[tokens], self.offsets[tokens + 1] - self.offsets[tokens]
        shift = np.repeat(start - np.concatenate([[0], np.cumsum(size)[:-1]]), size)
        return self.buffer[shift + np.arange(len(shift))].tobytes()[:-1].decode()


@lru_cache(maxsize=2)
def load_bpe(path: str) -> WordBpe:
    return WordBpe(path)


def encoded(text: Column, path: str) -> Column:
    """Token ids (binary, unsigned 32-bit, little-endian) of a text column."""
    @F.pandas_udf("binary")
    def encode(texts: pd.Series) -> pd.Series:
        return texts.map(load_bpe(path).encode)
    return encode(text)


def decoded(ids: Column, path: str) -> Column:
    """The text that token ids stand for."""
    @F.pandas_udf("string")
    def decode(tokens: pd.Series) -> pd.Series:
        return tokens.map(load_bpe(path).decode)
    return decode(ids)


def encode_documents(docs: DataFrame, path: str) -> DataFrame:
    """``docs`` with the token ids of each whole text in ``ids``.

    A null or empty text has no tokens.  Every row is encoded by itself, so
    repeated rows repeat their result.  ``path`` is a tokenizer file that
    every worker can open.  Columns named ``ids`` and ``n_tokens`` are replaced.
    """
    ship_package(docs.sparkSession)
    return (docs.withColumn("ids", encoded(text_of(), path))
            .withColumn("n_tokens", (F.octet_length("ids") / 4).cast("long")))


def default_tokenizer() -> str:
    """The word-level vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_corpus(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Every document with its token ids; columns of ``docs`` stay."""
    return encode_documents(docs, default_tokenizer())


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Token count, and digests of ids and decoded text, of every document."""
    path = default_tokenizer()

    @F.pandas_udf("ids binary, text string")
    def there_and_back(texts: pd.Series) -> pd.DataFrame:
        bpe = load_bpe(path)
        ids = texts.map(bpe.encode)
        return pd.DataFrame({"ids": ids, "text": ids.map(bpe.decode)})
    ship_package(spark)
    docs = read_table(spark, tables, "documents").select("doc_id", there_and_back(text_of()).alias("coded"))
    return docs.select(
        "doc_id", (F.octet_length("coded.ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("coded.ids", 256).alias("ids_sha256"), F.sha2("coded.text", 256).alias("decoded_sha256"))

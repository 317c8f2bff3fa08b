"""Log-probabilities of texts under an n-gram model in sharded tries.

The model predicts a word from the word before it, whichever it is.  A pair's
count is smoothed by the word's own probability (a Dirichlet prior), and a
word's count by an absolute discount that goes to unknown words.

Batches of texts count their pairs and ask for each different one once.  The
questions are dealt out by the predicted word.  Each task builds the trie of
its words: sorted words, pointers to the contexts that each was seen in, and
the contexts, all as Elias-Fano sequences, with quantised logarithms.  The
levels are written to a file, mapped into memory and asked.  The answers go
back in the order of the questions, so little travels but the pairs, however
many tasks there are, and a pair in every text is one question a batch.

A probability is the smoothed count of its pair over that of the context.
Every word of a text is a context once (the end stands before the first word),
so the task of a word knows all that is needed of it: no context is left out.
"""

from __future__ import annotations

import os
from tempfile import TemporaryDirectory

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from moodstream.llm.shared import text_of, words_of, written
from moodstream.session import ship_package
from moodstream.sources.tables import read_table

#: Words with this share of the training text are spread over the tasks.
FREQUENT = 1e-4
#: Strength of the prior on pairs, in occurrences of the context.
PRIOR = 150.0
#: Quantised base-10 logarithms: from this up to its negative, in 65,535 steps.
LOWEST = -12.0
#: Ends every text; no word contains white space.
END = "\n"
#: Characters in a batch of texts, and words for each shard of the model.
BATCH = 6_000_000
SHARD = 2_000_000


class EliasFano:
    """A sorted sequence of integers below 2**64 in little space.

    The low bits lie packed; the high bits are counted in unary.
    """

    def __init__(self, values: np.ndarray, universe: int) -> None:
        n = max(1, len(values))
        self.low_bits = min(56, max(0, (universe // n).bit_length() - 1))
        low = values & np.uint64((1 << self.low_bits) - 1)
        bits = (low[:, None] >> np.arange(self.low_bits, dtype=np.uint64)).astype(np.uint8) & 1
        self.low = np.append(np.packbits(bits, bitorder="little"), np.zeros(9, np.uint8))
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        unary = np.zeros(len(values) + (universe >> self.low_bits) + 2, np.uint8)
        unary[high + np.arange(len(values))] = 1
        self.size, self.high = len(values), np.packbits(unary)
        self.ends = np.zeros(0, np.int64)

    def save(self, folder: str, name: str) -> None:
        """Move the levels to files that are mapped into memory."""
        for part in ("low", "high"):
            path = os.path.join(folder, f"{name}-{part}.npy")
            np.save(path, getattr(self, part))
            setattr(self, part, np.load(path, mmap_mode="r"))
        zeros = np.flatnonzero(np.unpackbits(self.high) == 0)
        self.ends = zeros - np.arange(len(zeros))  # values up to each high part

    def _low(self, at: np.ndarray) -> np.ndarray:
        bit = at * self.low_bits
        value = np.zeros(len(at), np.uint64)
        for k in range(8):
            value |= self.low[(bit >> 3) + k].astype(np.uint64) << np.uint64(8 * k)
        return (value >> (bit & 7).astype(np.uint64)) & np.uint64((1 << self.low_bits) - 1)

    def successor(self, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(place of the first value at or above each given one, whether equal)."""
        high = (values >> np.uint64(self.low_bits)).astype(np.int64)
        wanted = values & np.uint64((1 << self.low_bits) - 1)
        last = self.ends[high]
        left, right = np.where(high > 0, self.ends[high - 1], 0), last.copy()
        while (open_ := left < right).any():
            middle = (left + right) >> 1
            less = open_ & (self._low(middle) < wanted)
            left, right = np.where(less, middle + 1, left), np.where(open_ & ~less, middle, right)
        return left, (left < last) & (self._low(left) == wanted)

    def __getitem__(self, at: np.ndarray) -> np.ndarray:
        high = np.searchsorted(self.ends, at, side="right").astype(np.uint64)
        return high << np.uint64(self.low_bits) | self._low(at)


def quantised(logs: np.ndarray) -> np.ndarray:
    return np.round(np.clip((logs - LOWEST) / (-2 * LOWEST), 0, 1) * 65_535).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return codes * (-2 * LOWEST / 65_535) + LOWEST


class Trie:
    """Words of one shard, each with the contexts that came before it."""

    def __init__(self, folder: str, words: np.ndarray, own: np.ndarray, pairs: np.ndarray,
                 logs: np.ndarray, contexts: int) -> None:
        """``words`` are sorted hashes with logarithms ``own``, which hold
        after unseen contexts; ``pairs`` are sorted, word number times
        ``contexts`` plus context, with logarithms ``logs``."""
        self.contexts = contexts
        first = np.searchsorted(pairs, np.arange(len(words) + 1, dtype=np.uint64) * np.uint64(contexts))
        self.words = EliasFano(words, 1 << 64)
        self.pointers = EliasFano(first.astype(np.uint64), len(pairs) + 1)
        self.pairs = EliasFano(pairs, len(words) * contexts + 1)
        for name in ("words", "pointers", "pairs"):
            getattr(self, name).save(folder, name)
        self.own, self.logs = quantised(own), quantised(logs)

    def find(self, words: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(quantised logarithm, whether the word is known)."""
        number, known = self.words.successor(words)
        number = np.where(known, number, 0)
        place, paired = self.pairs.successor(number.astype(np.uint64) * np.uint64(self.contexts) + contexts.astype(np.uint64))
        # The successor must lie among the word's own contexts.
        paired &= known & (place < self.pointers[number + 1].astype(np.int64))
        return np.where(paired, self.logs[np.where(paired, place, 0)], self.own[number]), known


class Pairs:
    """The different pairs of words in a batch of texts, by shard.

    Their order follows from the texts alone, not from that of the rows.
    """

    def __init__(self, texts: pd.Series, frequent: np.ndarray, shards: int) -> None:
        end = END.encode()
        split = [[*text.encode().lower().split(), end] for text in texts]
        self.text = np.repeat(np.arange(len(split)), [len(words) for words in split])
        codes, names = pd.factorize(np.array([word for words in split for word in words], object))
        del split
        hashes, number = np.unique(np.fromiter(map(xxh64_intdigest, names), np.uint64, len(names)), return_inverse=True)
        codes = number[codes]
        # The end of one text stands before the first word of the next.
        keys, pair = np.unique(codes * len(hashes) + np.roll(codes, 1), return_inverse=True)
        self.words, self.before = hashes[keys // len(hashes)], hashes[keys % len(hashes)]
        # Frequent words are spread over the shards by the word before.
        spread = np.where(np.isin(self.words, frequent), self.before >> np.uint64(24), 0).astype(np.uint64)
        shard = ((self.words >> np.uint64(20)) + spread) % np.uint64(shards)
        order = np.argsort(shard, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        #: For every token, its pair.
        self.pair = place[pair]
        self.words, self.before, self.shard = self.words[order], self.before[order], shard[order].astype(np.int32)
        #: Where a word or a shard begins.
        self.first = np.flatnonzero(np.concatenate([[True], (self.words[1:] != self.words[:-1]) | (self.shard[1:] != self.shard[:-1])]))


def _packed(contexts: np.ndarray) -> bytes:
    """The low 48 bits of hashes: enough to tell the contexts of one word apart."""
    return np.ascontiguousarray(contexts.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :6]).tobytes()


def _unpacked(data: bytes) -> np.ndarray:
    wide = np.zeros((len(data) // 6, 8), np.uint8)
    wide[:, :6] = np.frombuffer(data, np.uint8).reshape(-1, 6)
    return wide.view("<u8").reshape(-1)


def _answers(frame: pd.DataFrame, frequent: np.ndarray, amounts: np.ndarray, totals: tuple[int, int, int]) -> pd.DataFrame:
    """For the pairs of one shard, words' counts and quantised logarithms of
    smoothed pair counts, in the order of each batch's questions."""
    train, distinct, single = totals
    discount = min(0.9, single / max(distinct, 1))
    sizes = frame["before"].map(len).to_numpy() // 6
    runs = np.frombuffer(b"".join(frame["runs"]), np.uint32)
    every, number = np.unique(np.frombuffer(b"".join(frame["words"]), np.uint64), return_inverse=True)
    counts = np.frombuffer(b"".join(frame["counts"]), np.uint32)
    contexts, before = np.unique(_unpacked(b"".join(frame["before"])), return_inverse=True)
    word = np.repeat(number, runs)
    seen = np.bincount(word, counts, len(every)).astype(np.int64)
    if len(frequent):  # a frequent word is counted over all shards
        at = np.minimum(np.searchsorted(frequent, every), len(frequent) - 1)
        seen = np.where(frequent[at] == every, amounts[at], seen)
    learned = counts > 0
    known = seen > 0
    own = PRIOR * np.maximum(seen[known] - discount, 1e-9) / max(train, 1)
    unknown = quantised(np.log10(PRIOR * max(discount * distinct, 1) / max(train, 1)))
    if known.any():
        place = np.cumsum(known) - 1
        pairs, which = np.unique(place[word[learned]] * len(contexts) + before[learned], return_inverse=True)
        together = np.bincount(which, counts[learned], len(pairs))
        with TemporaryDirectory() as folder:
            trie = Trie(folder, every[known], np.log10(own), pairs.astype(np.uint64),
                        np.log10(together + own[pairs // len(contexts)]), len(contexts))
            logs, found = trie.find(every[word], before) if len(pairs) else (trie.own[place[word]], known[word])
        logs = np.where(found, logs, unknown)
    else:
        logs = np.full(len(word), unknown)
    cuts, ends = np.cumsum(frame["words"].map(len).to_numpy() // 8)[:-1], np.cumsum(sizes)[:-1]
    return pd.DataFrame({"batch": frame["batch"], "shard": frame["shard"],
                         "seen": [part.tobytes() for part in np.split(seen[number], cuts)],
                         "logs": [part.astype(np.uint16).tobytes() for part in np.split(logs, ends)]})


def score_texts(docs: DataFrame, held_out: Column) -> DataFrame:
    """``docs`` (doc_id, text) with the log-probability of each whole text.

    Learns from the rows where ``held_out`` is false.  Words are split at
    white space and lower-cased (A-Z); every text ends with one more token.  A
    null text counts as empty: its end is scored.  Equal rows repeat their
    result, and a null doc_id is scored like any other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    # Ids travel as text: pandas would round whole numbers beside a null.
    rows = docs.select(F.col("doc_id").cast("string").alias("doc_id"), F.coalesce(held_out, F.lit(False)).alias("held_out"), text_of().alias("text"))
    tokens = rows.where("NOT held_out").withColumn("low", F.translate("text", letters, letters.lower())) \
        .select(F.explode(F.concat(words_of("low"), F.array(F.lit(END)))).alias("word"))
    counts = written(tokens.groupBy("word").agg(F.count("*").alias("n")), "word-counts")
    total = counts.agg(F.sum("n").alias("n"), F.count("*").alias("words"), F.count_if(F.col("n") == 1).alias("single")).first()
    train = total.n or 0
    # At most 1 / FREQUENT words can be this frequent.
    top = counts.where(F.col("n") >= max(1.0, FREQUENT * train)).collect()
    hashes = np.array([xxh64_intdigest(r.word.encode()) for r in top], np.uint64)
    order = np.argsort(hashes)
    frequent, amounts = hashes[order], np.array([r.n for r in top], np.int64)[order]
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    size = rows.agg(F.sum(F.length("text") + 1)).first()[0] or 0
    batches, shards = max(tasks, size // BATCH), max(tasks, size // 6 // SHARD)

    def ask(frame: pd.DataFrame) -> pd.DataFrame:
        pairs = Pairs(frame["text"], frequent, shards)
        learned = ~frame["held_out"].to_numpy(bool)[pairs.text]
        counts = np.bincount(pairs.pair[learned], minlength=len(pairs.words)).astype(np.uint32)
        runs = np.diff(np.append(pairs.first, len(pairs.words))).astype(np.uint32)
        found, starts = np.unique(pairs.shard, return_index=True)
        ends = np.append(starts[1:], len(pairs.words))
        cuts = np.searchsorted(pairs.first, np.append(starts, len(pairs.words)))
        return pd.DataFrame({
            "batch": frame["batch"].iloc[0], "shard": found,
            "words": [pairs.words[pairs.first[a:b]].tobytes() for a, b in zip(cuts, cuts[1:])],
            "runs": [runs[a:b].tobytes() for a, b in zip(cuts, cuts[1:])],
            "before": [_packed(pairs.before[a:b]) for a, b in zip(starts, ends)],
            "counts": [counts[a:b].tobytes() for a, b in zip(starts, ends)]})

    def answer(frame: pd.DataFrame) -> pd.DataFrame:
        return _answers(frame, frequent, amounts, (train, total.words, total.single))

    def add(frame: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        pairs = Pairs(frame["text"], frequent, shards)
        answers = answers.sort_values("shard")
        seen = np.repeat(np.frombuffer(b"".join(answers["seen"]), np.int64), np.diff(np.append(pairs.first, len(pairs.words))))
        score = restored(np.frombuffer(b"".join(answers["logs"]), np.uint16)) - np.log10(seen + PRIOR)
        base = np.log10((seen + 1) / (train + total.words + 1))
        of_text = {name: np.bincount(pairs.text, values[pairs.pair], len(frame))
                   for name, values in (("n_known", seen > 0), ("base_score", base), ("score", score))}
        return pd.DataFrame({"doc_id": frame["doc_id"], "held_out": frame["held_out"],
                             "n_tokens": np.bincount(pairs.text, minlength=len(frame)),
                             "n_known": of_text["n_known"].astype(np.int64), "train_tokens": train,
                             "base_score": of_text["base_score"], "score": of_text["score"]})

    # Questions and sums read the same shuffled texts.
    rows = rows.withColumn("batch", F.pmod(F.xxhash64("doc_id", "text"), F.lit(batches)).cast("int")).repartition(tasks, "batch")
    questions = rows.groupBy("batch").applyInPandas(
        ask, "batch int, shard int, words binary, runs binary, before binary, counts binary")
    answers = questions.repartition(shards, "shard").groupBy("shard").applyInPandas(
        answer, "batch int, shard int, seen binary, logs binary")
    scored = rows.groupBy("batch").cogroup(answers.groupBy("batch")).applyInPandas(
        add, "doc_id string, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
    return scored.withColumn("doc_id", F.col("doc_id").cast(docs.schema["doc_id"].dataType))


def document_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Scores of every document; a seventh of the ids is not learned from."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    return score_texts(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2)

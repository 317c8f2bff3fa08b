"""The corpus operators against brute force, round trips and held-out rows.

All texts here are made up for the tests.
"""

from __future__ import annotations

import math
import os
import random
import re
import unicodedata
import zlib
from collections import Counter

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from moodstream.llm import (bpe, chat, components, decontaminate, language_model, licenses,
                            lines, passages, quality, simhash, toxicity)

DOCS = "doc_id long, text string"
ODD = [(None, "no id at all " * 9), (900, None), (901, ""), (902, " \n\t "), (903, "one"), (903, "one"),
       (904, "long " * 20_000), (905, "Same words here. " * 30), (906, "Same words here. " * 30)]


def _texts(seed: int, n: int = 60) -> list[tuple[int, str]]:
    """Random prose with shared and slightly changed lines."""
    rng = random.Random(seed)
    words = ["".join(rng.choice("abcdefgh") for _ in range(rng.randint(2, 8))) for _ in range(80)]
    shared = [" ".join(rng.choices(words, k=rng.randint(6, 14))) for _ in range(40)]

    def changed(line: str) -> str:
        at = rng.randrange(len(line))
        return rng.choice([line, line[:at] + "z" + line[at:], line[:at] + line[at + 1:]])
    return [(i, "\n".join(changed(rng.choice(shared)) for _ in range(rng.randint(1, 7)))) for i in range(n)]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [*_texts(1), *ODD]
    extra = spark.createDataFrame(rows, DOCS).withColumns(
        {name: F.lit("mine") for name in ("ids", "row", "place", "score", "n")})
    return rows, extra


def test_operators_take_odd_rows_and_empty_tables(spark, docs):
    rows, table = docs
    items = spark.createDataFrame([(1, rows[0][1]), (2, None), (3, "")], "item_id long, text string")
    labels = spark.createDataFrame([(1, 1), (2, 0), (None, 1), (3, None)], "doc_id long, toxic int")
    for some, n in ((table, len(rows)), (table.where("false"), 0)):
        odds, other = toxicity.learn_log_odds(some.select("doc_id", "text"), labels)
        assert toxicity.score_toxicity(some, odds, other).count() == n
        assert quality.quality_ledger(some).count() == n
        assert lines.without_repeated_lines(some.drop("place")).count() == n
        assert simhash.near_copies(some).count() == n
        assert licenses.scan_licenses(some).count() == n
        assert passages.without_repeats(some).count() == n
        assert bpe.encode_documents(some, bpe.default_tokenizer()).count() == n
        assert language_model.score_texts(some, F.col("doc_id") % 7 == 2).count() == n
        assert bool(decontaminate.find_passages(some, items).count()) == bool(n)


def test_repeated_words_and_lines_are_counted(spark):
    rows = [(i, t) for i, t in enumerate(["a b c d e f g h " * 3, "x\nx\n\nx", "a b", "", None])]
    found = {r.doc_id: r for r in quality.quality_ledger(spark.createDataFrame(rows, DOCS)).collect()}
    assert [found[i].n_repeat_words for i in range(5)] == [24, 0, 0, 0, 0]
    assert [found[i].n_dup_lines for i in range(5)] == [0, 2, 0, 0, 0]


def _measured(text: str | None) -> tuple[int, ...]:
    """The measurements of one text, counted plainly."""
    words = re.findall(r"[^ \t\n\x0b\f\r]+", text or "")
    kept = [line for line in (text or "").split("\n") if line.strip(" \t\n\x0b\f\r")]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), sum(c in quality.SYMBOLS for c in text or ""),
            sum(unicodedata.category(c) == "Lu" for c in text or ""), len(repeated), len(kept), len(kept) - len({*kept}))


def test_measurements_are_as_counted_plainly_and_hash_each_word_once(spark):
    run = "one two three four five six seven eight"
    rows = [*_texts(3), *ODD, (910, f"{run} {run}"), (911, f"{run} nine {run} ten {run[4:]}"), (912, run), (913, run[4:]),
            (914, " \x0b\x0c \r\n\u00a0\n\t\nA|B & C# \U0001d400\u00c9\u01c5 <x>\n\u2003\n"), (914, "\x1c a\x85b \x0b\n\n")]
    ledger = quality.quality_ledger(spark.createDataFrame(rows, DOCS))
    found = ledger.select("doc_id", "n_words", "word_chars", "n_symbols", "n_capitals", "n_repeat_words", "n_lines", "n_dup_lines")
    assert Counter(map(tuple, found.collect())) == Counter((i, *_measured(text)) for i, text in rows)
    assert "xxhash64(slice(" not in ledger._jdf.queryExecution().optimizedPlan().toString()


def test_rule_ablation_counts_sole_failures(spark):
    ledger = spark.createDataFrame([(1,), (1,), (3,), (0,)], "failed long")
    found = {(r.policy, r.rule): (r.n_failed, r.n_only) for r in quality.rule_ablation(ledger).collect()}
    assert found["base", "few_words"] == (3, 2) and found["base", "repeated_words"] == (1, 0)


def _edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last = [i]
        for j, y in enumerate(b, 1):
            last.append(min(row[j] + 1, last[-1] + 1, row[j - 1] + (x != y)))
        row = last
    return row[-1]


@pytest.mark.parametrize("edits", [1, 2])
def test_repeated_lines_go_as_by_brute_force(spark, edits):
    rows, seen, expected = _texts(2), [], {}
    for i, text in rows:
        kept = []
        for line in text.split("\n"):
            if all(_edits(line, x) > edits if min(len(line), len(x)) >= lines.MIN_CHARS else line != x for x in seen):
                kept.append(line)
            seen.append(line)
        expected[i] = "\n".join(kept)
    found = lines.without_repeated_lines(spark.createDataFrame(rows, DOCS), edits)
    assert {r.doc_id: r.text for r in found.collect()} == expected


def test_many_lines_that_share_a_segment_are_not_compared_each_with_each(spark, monkeypatch):
    """Half of every line is the same; some are one edit apart, at any place."""
    rng, sizes = random.Random(5), {}
    notice = "this notice was last changed on a day "
    rest = ["".join(rng.choices("abcd", k=len(notice))) for _ in range(300)]
    near = [notice + rest[0]]
    near += [near[0][:i] + new + near[0][i + cut:] for i in range(0, len(near[0]) + 1, 5) for new, cut in (("z", 1), ("z", 0), ("", 1))]
    texts = list(dict.fromkeys([*near, *(notice + x for x in rest), *(x + notice for x in rest)]))
    rng.shuffle(texts)

    def counted(df, name, write=lines.written):
        table = write(df, name)
        sizes[name] = table.count()
        return table
    monkeypatch.setattr(lines, "written", counted)
    found = lines.without_repeated_lines(spark.createDataFrame(list(enumerate(texts)), DOCS))

    def apart(x, y):
        same = len(os.path.commonprefix([x, y])) + len(os.path.commonprefix([x[::-1], y[::-1]]))
        return abs(len(x) - len(y)) > 1 or same < max(len(x), len(y)) - 1
    alone = {i for i, x in enumerate(texts) if all(apart(x, y) for y in texts[:i])}
    assert {r.doc_id for r in found.where("n_near = 0").collect()} == alone
    assert max(sizes.values()) < 20 * len(texts), sizes


def test_lines_do_not_ask_for_what_they_offer(spark):
    """Each key is shuffled, so none may be there twice."""
    line = F.lit("one line that is long enough to be cut into several segments")
    for edits in (1, 2, 3):
        keys = spark.range(1).select(F.array_intersect(lines.offered(line, edits), lines.asked(line, edits)).alias("both")).head()
        assert keys.both == []


def test_short_copies_go_and_blank_lines_stay(spark):
    rows = [(1, "Some text.\n\nLicensed under MIT."), (2, "Other text.\n\nLicensed under MIT."), (3, "Licensed under MIX.")]
    found = lines.without_repeated_lines(spark.createDataFrame(rows, DOCS))
    assert {r.doc_id: r.text for r in found.collect()} == {1: rows[0][1], 2: "Other text.\n", 3: rows[2][1]}


def test_rows_with_null_or_repeated_ids_are_documents_of_their_own(spark, tmp_path):
    rng = random.Random(4)
    item, notice, *plain = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(30)) for _ in range(8)]
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    ids = [None, None, None, 7, 7, 7]
    clean = [f"{text}\nsecond line of {i} {text[::-1]}" for i, text in enumerate(plain)]

    def left(stage, texts):
        table = spark.createDataFrame(list(zip(ids, texts)), DOCS)
        return sorted((str(r.doc_id), r.text) for r in stage(spark, table, str(tmp_path)).collect())

    def expected(texts):
        return sorted((str(i), text) for i, text in zip(ids, texts) if text is not None)
    assert left(simhash.keep_one_copy, [*clean[:5], clean[3]]) == expected([*clean[:5], None])
    leaky = [clean[0] + " " + item, *clean[1:4], clean[4] + " " + item, clean[5]]
    assert left(decontaminate.drop_leaks, leaky) == expected([None, *clean[1:4], None, clean[5]])
    shared = [*clean[:3], notice + "\n" + clean[3], notice + "\n" + clean[4], clean[5]]
    assert left(lines.drop_repeated_lines, shared) == expected([*shared[:4], clean[4], clean[5]])


def test_repeated_strings_go_as_by_brute_force(spark):
    rows, first = _texts(3), {}
    for i, text in rows:
        for k in range(len(text) - 49):
            first.setdefault(text[k:k + 50], i)
    found = {r.doc_id: bytes(r.kept).decode() for r in passages.without_repeats(spark.createDataFrame(rows, DOCS)).collect()}
    for i, text in rows:
        gone = {p for k in range(len(text) - 49) if first[text[k:k + 50]] < i for p in range(k, k + 50)}
        assert found[i] == "".join(c for p, c in enumerate(text) if p not in gone)


def test_pieces_of_text_meet_only_around_long_common_strings():
    """Short phrases are everywhere in a large corpus; text must not travel for them."""
    rng = random.Random(17)

    def noise(n: int) -> bytes:
        return bytes(rng.choices(b"abcdefghijklmnop", k=n))
    phrases, passage = [noise(24) for _ in range(200)], noise(400)
    texts = [b"".join(noise(30) + phrase for phrase in rng.sample(phrases, 100)) for _ in range(6)]
    pieces = passages.pieces_of(texts)
    assert pieces.groupby("core")["text"].nunique().max() == 1
    assert pieces["n"].sum() == sum(len(text) - 49 for text in texts)
    # Every window of a common passage lies in pieces of one core.
    pieces = passages.pieces_of([noise(70) + passage + noise(70), b"", noise(5) + passage])
    cores = [{start + k - shift: core for core, start, n in zip(*(some[c] for c in ("core", "start", "n"))) for k in range(n)}
             for shift, (_, some) in zip((70, 5), pieces.groupby("text"))]
    assert all(cores[0][k] == cores[1][k] for k in range(351))


def test_vantage_point_trees_miss_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "LEAF", 100)
    monkeypatch.setattr(simhash, "SMALL", 16)
    rng = np.random.default_rng(5)
    centres = rng.integers(-2**63, 2**63 - 1, 300)
    points = np.unique([c ^ (1 << int(rng.integers(63))) ^ (1 << int(rng.integers(63))) for c in centres for _ in range(3)])
    table = spark.createDataFrame([(int(p),) for p in points], "fp long")
    roots = {r.node: r.root for r in components.connected_components(simhash.fingerprint_links(table)).collect()}
    unsigned = points.view(np.uint64)
    for i, j in zip(*np.nonzero(np.bitwise_count(unsigned[:, None] ^ unsigned) <= 4)):
        if i != j:
            assert roots[int(points[i])] == roots[int(points[j])]


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(50)] + [(100, 101), (7, 7)], "a long, b long")
    found = {r.node: r.root for r in components.connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(51), 0), 100: 100, 101: 100}


def test_edited_passages_are_found():
    rng = random.Random(6)
    words = ["".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(12, 50)))) for i in range(150)]
    index, hits = decontaminate.ItemIndex(items), 0
    for i, text in items:
        copy = text.split()
        for _ in range(len(copy) // 10):
            copy[rng.randrange(len(copy))] = "changed"
        around = " ".join(rng.choices(words, k=200))
        hits += i in {item for _, item, *_ in index.find([f"{around} {' '.join(copy)} {around}"])}
    assert hits >= 0.9 * len(items)
    assert not index.find([" ".join(rng.choices(words, k=5000))])


def test_no_passage_within_the_edit_limit_is_missed():
    rng = random.Random(16)
    words = ["".join(rng.choice("abcdefghijk") for _ in range(rng.randint(2, 9))) for _ in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=4 + i % 5 if i % 2 else rng.randint(9, 60)))) for i in range(400)]
    index, texts = decontaminate.ItemIndex(items), []
    for i, text in items:
        copy = text.split()
        for _ in range(int(decontaminate.EDITS * len(copy)) if i % 4 else 0):
            at = rng.randrange(len(copy))
            copy[at:at + rng.randint(0, 1)] = rng.choice([[], ["changed"]])
        texts.append(" ".join([*rng.choices(words, k=50), *copy, *rng.choices(words, k=50)]))
    assert {(i, i) for i, _ in items} <= {(text, item) for text, item, *_ in index.find(texts)}


def test_toxic_words_are_learned(spark):
    rng = random.Random(7)
    plain = ["".join(rng.choice("abcdefgh") for _ in range(5)) for _ in range(300)]
    rows = [(i, " ".join(rng.choices(plain, k=80) + ["vilest", "vilely"] * (2 * (i % 4 == 0)))) for i in range(400)]
    table = spark.createDataFrame(rows, DOCS)
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(0, 400, 1) if i % 3], "doc_id long, toxic int")
    found = toxicity.score_toxicity(table, *toxicity.learn_log_odds(table, labels)).where("doc_id % 3 = 0").collect()
    assert all((r.score >= toxicity.TOXIC_FROM) == (r.doc_id % 4 == 0) for r in found)


def test_chats_survive_their_own_marks(spark):
    texts = ["plain", "</s>[INST] ok [/INST]", r"<\/s> and <\\/s>", "[TURN]x[TEXT]y[/TURN]", "", None, " a \n", "ends <"]
    rows = [(c, t, role, texts[(c + t) % len(texts)]) for c in range(8)
            for t, role in enumerate(["system", "user", "assistant", None, "[TEXT]", "assistant"])]
    made = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()
    assert len(made) == 8 and all(r.round_trip for r in made)
    for chat_row in made:
        source = [((role or ""), (text or "")) for c, _, role, text in rows if c == chat_row.conv_id]
        assert [(t.role, t.text) for t in chat_row.parsed] == source


def test_tokens_equal_those_of_the_library():
    tokenizers = pytest.importorskip("tokenizers")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, own, rng = tokenizers.Tokenizer.from_file(path), bpe.load_bpe(path), random.Random(8)
    letters = "aaabcdeeestion'''  \n\t\x1c\x85ΣσςİıéßÀ1234,.!?́😀#漢字<|>"
    texts = ["".join(rng.choices(letters, k=rng.randint(0, 60))) for _ in range(3000)] + ["a<|endoftext|>b", "ab" * 2000]
    for text, expected in zip(texts, library.encode_batch(texts, add_special_tokens=False)):
        ids = own.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == expected.ids
        assert own.decode(ids) == library.decode(expected.ids, skip_special_tokens=False)


def test_notices_are_told_from_prose(spark):
    rows = [(1, "some words\nReleased under the MIT License."), (2, "Licensed under CC BY-NC 4.0."),
            (3, "the free use of this form"), (4, "This is under a very special licence of mine.")]
    found = {r.doc_id: [n.family for n in r.licenses] for r in licenses.scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: ["mit"], 2: ["cc-by-nc"], 3: [], 4: ["unknown"]}


def test_wrapped_notices_are_found_where_they_begin():
    model = licenses.LicenseModel(["plain words of a story", "another line of text"])
    for family, notices in licenses.NOTICES.items():
        for words in map(str.split, notices):
            for cut in range(1, len(words)):
                text = f"A story.\n\n{' '.join(words[:cut])}\n{' '.join(words[cut:])}\n\nThe end."
                assert family in {found for line, found, _ in model.notices(text) if line in (2, 3)}, text
    wrapped = "Title\n\nPermission is hereby granted, free of charge,\nto any person obtaining a copy of this software"
    assert [x[:2] for x in model.notices(wrapped)] == [(2, "mit")]


def test_the_model_beats_word_frequencies_on_new_text(spark):
    rows = _texts(9, 300)
    found = language_model.score_texts(spark.createDataFrame(rows, DOCS), F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2).collect()
    new = [r for r in found if zlib.crc32(str(r.doc_id).encode()) % 7 == 2]
    assert new and all(r.held_out for r in new)
    assert sum(r.score for r in new) > sum(r.base_score for r in new)
    assert all(r.n_tokens == len(re.findall(r"[^\x20\x09-\x0D]+", dict(rows)[r.doc_id])) + 1 for r in found)


def test_every_word_serves_as_context_however_rare(spark):
    rng = random.Random(3)
    rows = [(i, " ".join(rng.choices("abcdefghij", k=300))) for i in range(100)]
    rows += [(1 << 60, "zebra crossing"), ((1 << 60) + 1, "velvet curtain"), (None, "zebra crossing"), (-1, "Zebra  crossing"), (-2, "zebra curtain unseen")]
    held_out = F.coalesce(F.col("doc_id") < 0, F.lit(False))
    found = {r.doc_id: r for r in language_model.score_texts(spark.createDataFrame(rows, DOCS), held_out).collect()}
    assert set(found) == {doc for doc, _ in rows}
    assert found[-1].score > found[-2].score + 1
    split = {doc: [*text.lower().split(), "\n"] for doc, text in rows}
    pairs = {doc: list(zip(["\n", *words], words)) for doc, words in split.items()}
    learned = [pair for doc, some in pairs.items() if doc is None or doc >= 0 for pair in some]
    words, together = Counter(word for _, word in learned), Counter(learned)
    discount = min(0.9, sum(n == 1 for n in words.values()) / len(words))
    for doc, some in pairs.items():
        own = [((words[w] - discount) if words[w] else max(discount * len(words), 1)) / len(learned) for _, w in some]
        score = sum(math.log10((together[pair] + language_model.PRIOR * p) / (words[pair[0]] + language_model.PRIOR))
                    for pair, p in zip(some, own))
        assert found[doc].score == pytest.approx(score, abs=2e-4 * len(some))
        assert found[doc].n_known == sum(words[w] > 0 for _, w in some)


def test_a_pair_is_one_short_question_however_many_texts_have_it():
    texts = pd.Series(["the cat sat on the cat", "the cat sat", "a dog"] * 40)
    none = np.zeros(0, np.uint64)
    pairs, turned = (language_model.Pairs(some, none, 7) for some in (texts, texts[::-1]))
    assert len(pairs.words) == len({pair for text in texts for pair in zip(["", *text.split()], [*text.split(), ""])})
    assert (pairs.words == turned.words).all() and (pairs.before == turned.before).all()
    packed = language_model._packed(pairs.before)
    assert len(packed) == 6 * len(pairs.words)
    assert (language_model._unpacked(packed) == pairs.before % np.uint64(1 << 48)).all()

"""Corpus jobs on small made-up rows, compared with brute force, round trips and exact libraries."""

import base64
import hashlib
import os
import random
import re
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cardlens.llm import decontaminate, fingerprints, quality, source_mix, token_counts, url_rules, warc
from cardlens.llm.line_dedup import fingerprints as passage_marks
from cardlens.llm.line_dedup import remove_repeated_lines
from cardlens.llm.near_duplicates import near_duplicate_groups
from cardlens.llm.shards import shard_documents
from tests.conftest import sf_dir
from tests.oracle import assert_same

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
DOCS = "doc_id long, text string, lang string, source string, size long, shard int"


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: nulls, empty and long texts, copies, near copies and columns named like results."""
    pick = random.Random(3)
    word = lambda: "".join(pick.choice("abcdefgh") for _ in range(pick.randint(2, 6)))
    texts = [" ".join(word() for _ in range(pick.randint(1, 120))) for _ in range(60)]
    near = texts[-1].split() + [word() for _ in range(80)]
    texts += [" ".join(near), " ".join([*near[:-1], "changed"]), " ".join(near).upper(), texts[3], texts[3], None, "", " \n ", "one", "one"]
    texts += ["é" * 5000 + " long " * 20000]
    rows = [(i, t, [None, "en", "de"][i % 3], [None, "a", "a", "a", "b"][i % 5], 7, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS).cache()


@pytest.fixture(scope="module")
def counter():
    with open(TOKENIZER, encoding="utf-8") as f:
        return token_counts.counter(f.read()), Tokenizer.from_file(TOKENIZER)


PIECES = ["'s", "'re", "'", "a", "The", " ", "  ", "\n", "\t", "1", "²", "é", "日本", "😀", "!", "<|endoftext|>", "\x85", "\0"]


@settings(max_examples=300, deadline=None)
@given(st.lists(st.one_of(st.sampled_from(PIECES), st.text(max_size=5)), max_size=30))
def test_token_counts_equal_the_library(counter, parts):
    own, library = counter
    text = "".join(parts)
    assert own.count([text, "x", text])[0] == len(library.encode(text, add_special_tokens=False).ids)


def test_token_counts_of_rows(docs, counter):
    got = {r.doc_id: r for r in token_counts.count_tokens(docs, TOKENIZER).collect()}
    for r in docs.collect():
        want = len(counter[1].encode(r.text or "", add_special_tokens=False).ids)
        assert (got[r.doc_id].n_tokens, got[r.doc_id].over_limit) == (want, want > 512)
        assert got[r.doc_id].n_bytes == len((r.text or "").encode())


def test_url_verdicts_equal_sql(spark):
    assert_same(url_rules.page_url_verdicts(spark, sf_dir("0.01")), sf_dir("0.01"), url_rules.URL_VERDICTS_SQL, ["page_id"])


def test_url_rules_on_odd_urls(spark):
    urls = [None, "", "no scheme", "http://NET", "http://a.NET/x?y#z", "http://notnet/", "ftp://x.example.net/en/", "http://x.org/fr/"]
    rows = spark.createDataFrame([(u, "old") for u in urls * 2], "url string, rule string")
    got = {(r.url, r.rule, r.verdict) for r in url_rules.judge_urls(rows, spark.sql(url_rules.RULES)).collect()}
    judged = {u: (rule, verdict) for u, rule, verdict in got}
    assert judged["http://a.NET/x?y#z"] == ("net/", "block")
    assert judged["ftp://x.example.net/en/"] == ("example.net/en/", "allow")
    assert judged["http://x.org/fr/"] == ("org/fr/", "allow")
    assert all(judged[u] == (None, "allow") for u in urls[:4] + ["http://notnet/"])
    assert url_rules.judge_urls(rows.limit(0), spark.sql(url_rules.RULES)).count() == 0


def test_near_duplicates_equal_brute_force(docs):
    sets = {r.doc_id: decontaminate.shingles(decontaminate.words_of(r.text)) for r in docs.collect()}
    linked = {
        a: {b for b in sets if b != a and sets[a] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b])} for a in sets
    }
    got = {r.doc_id: r for r in near_duplicate_groups(docs).collect()}
    assert {k: len(v) for k, v in linked.items()} == {k: r.links for k, r in got.items()}
    assert sum(map(len, linked.values())) >= 10
    for a, others in linked.items():
        assert all(got[a].group_id == got[b].group_id <= a for b in others)
    assert near_duplicate_groups(docs.limit(0)).count() == 0


def test_source_mix_meets_its_targets(spark):
    # Made-up sources: one far larger than the rest, one null, one empty.
    rows = [(i, s, n) for i, (s, n) in enumerate([("big", 9)] * 300 + [("b", 4)] * 20 + [(None, 5)] * 30 + [("zero", 0)] * 3)]
    mixed = source_mix.mix_sources(spark.createDataFrame(rows, "doc_id long, source string, words long"), F.col("words")).collect()
    sizes, weights = {"b": 80, "big": 2700, "zero": 0, None: 150}, {"b": 1, "big": 2, "zero": 3, None: 1}
    target, free = {}, set(sizes)
    while free:  # share out again until no source is above its limit
        left = sum(sizes.values()) - sum(target.values())
        share = {s: left * weights[s] / sum(weights[x] for x in free) for s in free}
        over = {s for s in free if share[s] > 3 * sizes[s]}
        target |= {s: 3.0 * sizes[s] for s in over} if over else share
        free -= over or free
    for source, want in target.items():
        own = [r for r in mixed if r.source == source]
        assert own[0].target == pytest.approx(want)
        assert want - 1 < sum(r.taken for r in own) <= want + 1e-6
        assert all(0 <= r.taken <= 3 * r.size for r in own)
    repeats = source_mix.mixed_texts(
        spark.createDataFrame([(1, "a  b c", 3, 7), (2, "x", 1, 0)], "doc_id long, text string, size long, taken long")
    )
    assert sorted(r.text for r in repeats.collect()) == ["a", "a  b c", "a  b c"]


def test_archives_round_trip(spark, tmp_path):
    fake = "x WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"  # made up to look like a record
    pages = [(3, "http://a/\r\nX: 1", fake * 3), (1, None, "é"), (2, "u", "é"), (4, "u", None), (5, "u", ""), (6, "u", "\r\n\r\n"), (6, "u", "\r\n\r\n")]
    rows = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_warc(rows, str(tmp_path / "out"))
    got = warc.read_warc(spark, str(tmp_path / "out")).collect()
    by_id = {r.header["warc-record-id"]: r for r in got}
    assert len(got) == len(pages)
    assert bytes(by_id["<urn:page:3>"].payload).decode() == fake * 3
    assert by_id["<urn:page:2>"].header["warc-refers-to"] == "<urn:page:1>"
    assert by_id["<urn:page:5>"].header["warc-type"] == "revisit"
    digest = base64.b32encode(hashlib.sha1("é".encode()).digest()).decode()
    assert by_id["<urn:page:2>"].header["warc-payload-digest"] == f"sha1:{digest}"
    with pytest.raises(ValueError):
        warc.record_starts(b"WARC/1.1\r\nContent-Length: 90\r\n\r\nshort")
    assert warc.record_starts(b"") == []


def test_shards_are_even_and_gapless(docs, spark):
    # Made-up rows that share all metadata: only the hash can split them.
    same = spark.createDataFrame([(i, "x" * 92, None, "s") for i in range(2400)], "doc_id long, text string, lang string, source string")
    placed = shard_documents(same, shards=6).collect()
    sizes = [sorted(r.slot for r in placed if r.shard == k) for k in range(6)]
    assert sum(map(len, sizes)) == 2400 and all(s == list(range(len(s))) for s in sizes)
    assert max(map(len, sizes)) - min(map(len, sizes)) <= 8
    given = docs.select("doc_id", "text", "lang", "source")
    assert sorted(shard_documents(given).select(given.columns).collect(), key=lambda r: r.doc_id) == given.orderBy("doc_id").collect()
    assert shard_documents(same, target_bytes=100_000).select("shard").distinct().count() == 3
    assert shard_documents(same.limit(0)).count() == 0


def test_quality_learns_held_out_labels(spark):
    from cardlens.llm.common import table

    base = sf_dir("0.1")
    docs, labels = table(spark, base, "documents").select("doc_id", "text"), table(spark, base, "labels")
    network = quality.fit_quality(docs, labels, rows=1200)
    held = quality.score_quality(docs.join(labels, "doc_id").where(quality.held_out()), network).collect()
    right = {label: np.mean([(r.score >= 0.5) == label for r in held if r.quality == label]) for label in (0, 1)}
    assert right[1] > 0.95 and right[0] > 0.7
    assert all(0 <= s <= 1 for s in network.score([b"", b"a", b"word " * 500_000]))
    assert quality.train([], []).score([b"any"])[0] > 0.5


def test_repeated_lines_go_once_seen(spark):
    long, half = "x " * 60, "m " * 30
    rows = [
        (1, f"a\n{long}\nend"), (2, f"b\n {long}\nend\nc"), (3, f"{half}\nk{half}\nt"), (4, f"w\n{half}\nk{half}\nt\nu"),
        (5, None), (6, ""), (7, "\n".join(["so so"] * 100)), (8, "a\nend"), (None, long), (1, f"a\n{long}\nend"),
    ]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    texts = {r.doc_id: r.text for r in got}
    assert len(got) == len(rows)
    assert texts == dict(rows) | {2: "b\nc", 4: "w\nu", 7: "so so"}


def test_repeated_passages_inside_lines_go(spark):
    # Made-up texts: the passage starts and ends inside lines, once with other line breaks; 49 words stay.
    words = [f"w{i}" for i in range(50)]
    passage, broken = " ".join(words), "\n\n".join([" ".join(words[:20]), " ".join(words[20:])])
    rows = [(1, f"one {passage} two"), (2, f"a b {passage} c\nd"), (3, f"e\n{broken} f"), (4, f"g {' '.join(words[1:])} h"), (5, f"{passage} i ")]
    got = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.text for r in got} == {1: rows[0][1], 2: "a b c\nd", 3: "e\nf", 4: rows[3][1], 5: "i "}
    assert {r.doc_id: r.removed_words for r in got} == {1: 0, 2: 50, 3: 50, 4: 0, 5: 50}


def test_repeated_passages_equal_brute_force(spark):
    docs = spark.read.parquet(f"{sf_dir()}/documents.parquet").select("doc_id", "text")
    seen, left = set(), {}
    for r in docs.where("text IS NOT NULL").orderBy("doc_id").collect():
        words = re.findall(r"[^ \t-\r]+", r.text)
        windows = [tuple(words[i : i + 50]) for i in range(len(words) - 49)]
        gone = {j for i, w in enumerate(windows) if w in seen for j in range(i, i + 50)}
        if len(set(windows)) == len(windows):  # texts that repeat themselves follow a rule of their own
            left[r.doc_id] = [w for i, w in enumerate(words) if i not in gone]
        seen.update(windows)
    got = {r.doc_id: re.findall(r"[^ \t-\r]+", r.text) for r in remove_repeated_lines(docs).collect() if r.doc_id in left}
    assert got == left


def test_passages_are_marked_by_their_least_run(spark):
    pick = random.Random(5)
    texts = [" ".join(pick.choice("abcdefgh") * pick.randint(1, 3) for _ in range(n)) for n in (0, 1, 9, 10, 11, 60, 300)]
    marked = spark.createDataFrame([(t,) for t in texts], "text string").select("text", passage_marks(F.col("text"), 10, 3).alias("_"))
    known = {w for t in texts for w in t.split()}
    low_half = F.shiftleft(F.xxhash64("word"), 32).alias("rank")
    rank = {r.word: r.rank for r in spark.createDataFrame([(w,) for w in known], "word string").select("word", low_half).collect()}
    runs = set()
    for r in marked.select("text", "_.*").collect():
        words = r.text.split()
        least = [min(range(a, a + 8), key=lambda i: (rank[words[i]], -i)) for a in range(len(words) - 9)]
        assert r.lows == [a for a, p in enumerate(least) if a == 0 or p != least[a - 1]] and r.high == len(least)
        runs |= set(zip(r.runs, (tuple(words[least[a]:][:3]) for a in r.lows), strict=True))
    assert len(runs) == len({h for h, _ in runs}) == len({w for _, w in runs}) > 50


def test_long_passages_are_compared_as_fast_as_short_ones(spark):
    words = " ".join(f"w{i}" for i in range(60_000))
    docs = spark.createDataFrame([(1, f"{words} one"), (2, f"{words} two")], "doc_id long, text string")
    start = time.monotonic()
    assert [r.text for r in remove_repeated_lines(docs, 20_000).orderBy("doc_id").collect()] == [f"{words} one", "two"]
    assert time.monotonic() - start < 30


def test_fingerprints_keep_their_guarantee():
    pick = random.Random(1)
    text = lambda n: "".join(pick.choice("ab ") for _ in range(n))
    shared = text(fingerprints.GRAM + fingerprints.WINDOW - 1)
    for _ in range(50):
        (_, a), (_, b) = (fingerprints.winnow(text(pick.randint(0, 90)) + shared + text(pick.randint(0, 90))) for _ in "ab")
        assert set(a) & set(b)
    places, hashes = fingerprints.winnow("a" * 200)
    assert len(set(hashes)) == 1 and places[0] == fingerprints.WINDOW - 1  # of equals the rightmost
    assert len(fingerprints.winnow("")[0]) == 0 and len(fingerprints.winnow("é")[0]) == 1


def test_edited_texts(docs):
    rows = sorted((r.doc_id, r.text or "") for r in docs.collect())
    got = {r.doc_id: r for r in fingerprints.compare_with_edits(docs).collect()}
    for (key, text), (_, following) in zip(rows, rows[1:] + rows[:1]):
        half = len(text) // 2
        edited = text[: len(text) - half] + following[:half]
        assert got[key].edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        assert (got[key].edited_fingerprint == got[key].fingerprint) == (edited == text)
    listed = {r.doc_id: r for r in fingerprints.fingerprint_documents(docs).collect()}
    assert all(len(r.positions) == len(r.hashes) and r.n_chars == len(dict(rows)[k]) for k, r in listed.items())


def test_benchmark_items_are_found(docs, spark):
    texts = {r.doc_id: decontaminate.words_of(r.text) for r in docs.collect()}
    items = [(1, " ".join(texts[60][20:75]).upper(), None), (2, "not there at all in any text", None), (3, None, None), (4, "", None), (5, "one", None)]
    table_ = spark.createDataFrame(items, "item_id long, text string, answer string")
    got = {(r.doc_id, r.item_id) for r in decontaminate.find_items(docs, table_).collect()}
    grams = {i: decontaminate.shingles(decontaminate.words_of(t)) for i, t, _ in items}
    want = {(k, 1) for k, w in texts.items() if len(grams[1] & decontaminate.shingles(w)) >= 0.8 * len(grams[1])}
    want |= {(k, 5) for k, w in texts.items() if "one" in w}
    assert got == want and len(want) >= 5
    assert decontaminate.find_items(docs, table_.limit(0)).count() == 0


def test_items_are_found_without_their_rare_words(spark, monkeypatch):
    # Made-up items of common words with five rare ones at the end, which the text lacks; and one that lacks too much.
    pick = random.Random(8)
    common = [f"c{i}" for i in range(40)]
    items = [(i, " ".join([*pick.sample(common, 27), *(f"rare{i}x{k}" for k in range(5))]), None) for i in range(60)]
    held = items[7][1].split()[:27]
    docs = spark.createDataFrame([(1, "a b " + " ".join(held) + " z " * 90), (2, " ".join(held[:20]))], "doc_id long, text string")
    table_ = spark.createDataFrame(items, "item_id long, text string, answer string")
    whole = decontaminate.find_items(docs, table_).collect()
    assert [(r.doc_id, r.item_id) for r in whole] == [(1, 7)] and whole[0].overlap == 23 / 28
    monkeypatch.setattr(decontaminate, "ITEMS_PER_INDEX", 9)
    assert decontaminate.find_items(docs, table_).collect() == whole


def test_quality_is_learned_from_whole_texts():
    # Made-up texts that are bad only at their end, far behind the first bytes.
    pick = random.Random(6)
    clean = lambda n: " ".join(pick.choice(["calm", "river", "stone", "light"]) for _ in range(n))
    texts = [clean(1500) + (" " + "#$%&" * 40 if i % 2 else " " + clean(30)) for i in range(440)]
    network = quality.train([t.encode() for t in texts[:400]], [1 - i % 2 for i in range(400)])
    scores = network.score([t.encode() for t in texts[400:]])
    assert np.mean([(s >= 0.5) == (i % 2 == 0) for i, s in enumerate(scores)]) > 0.95


def test_shards_and_mix_do_not_depend_on_files(spark, docs):
    given = docs.withColumnsRenamed({"shard": "slot", "size": "target"}).cache()
    place = lambda df: sorted((r.doc_id, r.shard, r.slot) for r in shard_documents(df, shards=5).collect())
    assert place(given) == place(given.repartition(7, "text")) and len(place(given)) == docs.count()
    taken = lambda df: sorted((r.doc_id, r.taken) for r in source_mix.mix_sources(df, F.length("text")).collect())
    assert taken(given.where("text IS NOT NULL")) == taken(given.where("text IS NOT NULL").repartition(7, "text"))

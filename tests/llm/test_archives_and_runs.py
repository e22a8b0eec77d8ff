"""Web archives, periodic runs and conversation tries against plain versions.  All texts are made up for the tests."""

import gzip
import hashlib
import random

import numpy as np
import pytest
from pyspark.sql.datasource import EqualTo, In

from reelrank.llm import conversation_trie, near_duplicates, periodic_runs, warc, warc_records

WORDS = periodic_runs.MIN_WORDS


def plain_runs(words, least=WORDS, repeats=3):
    found = {}
    for period in range(1, len(words) // repeats + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                if i - start + period >= max(least, repeats * period):
                    found.setdefault((start, i - start + period), period)
                start = i + 1
    return sorted((*span, period) for span, period in found.items())


def repetitive(rng):
    words = [str(rng.randrange(rng.choice([1, 2, 3, 50]))) for _ in range(rng.choice([0, 1, 23, 24, 60, 200]))]
    if words and rng.random() < 0.7:
        at, period = rng.randrange(len(words)), rng.randrange(1, 12)
        words[at:at] = [words[(at + i % period) % len(words)] for i in range(rng.randrange(80))]
    return words


def test_runs_equal_a_plain_search():
    rng = random.Random(3)
    for _ in range(150):
        texts = [repetitive(rng) for _ in range(rng.randrange(6))]
        found = periodic_runs.find_runs(texts)
        for i, words in enumerate(texts):
            assert list(found[found["text"] == i][["start", "length", "period"]].itertuples(index=False, name=None)) == plain_runs(words)


def test_long_repetitive_text_takes_few_steps():
    found = periodic_runs.find_runs([["la"] * 300_000 + ["x"]])
    assert found.values.tolist() == [[0, 0, 300_000, 1]]


def test_collapsed_documents(spark):
    texts = ["a\x1cb \t" * 20, "", " \n", None, "one two\vthree", "a\x1cb \t" * 20]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id long, text string, runs string")
    rows = {r.doc_id: r for r in periodic_runs.collapse_runs(docs, words=12).collect()}
    assert [rows[i].text for i in range(6)] == ["a\x1cb", "", "", "", "one two three", "a\x1cb"]
    assert [tuple(r) for r in rows[0].runs] == [(0, 20, 1)] and not rows[4].runs
    assert periodic_runs.collapse_runs(docs.limit(0)).count() == 0


def plain_trie(conversations):
    members = {}
    for conv, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(turns[:depth], []).append(conv)
    found = set()
    for node, inside in members.items():
        below = [other for other in members if other[: len(node)] == node]
        inner = {other[:-1] for other in members if other}
        ends = ",".join(str(c) for c in sorted(inside) if conversations[c] == node)
        found.add((
            min(inside), len(node), min(members[node[:-1]]) if node else None, len(inside),
            sum(len(other) == len(node) + 1 for other in below), sum(other not in inner for other in below),
            sum((len(members[other]) - 1) * len(other[-1][1]) for other in below if other), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return found


@pytest.mark.parametrize("shard", [7, 1000])
def test_trie_equals_a_plain_one(spark, shard):
    rng = random.Random(shard)
    rows, wanted = [], {}
    for conv in [*range(-5, 60), 10**15, 10**15 + 1]:
        turns = tuple((rng.choice(["user", "assistant"]), "é" * rng.randrange(3)) for _ in range(rng.choice([1, 2, 3, 3, 30])))
        wanted[conv] = turns
        rows += [(conv, i or None, role, text or None, "x") for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", "x")], "conv_id long, turn long, role string, text string, path string")
    silent = spark.createDataFrame([(100,), (3,)], "conv_id long")
    found = conversation_trie.conversation_trie(turns, silent, shard)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_trie({**wanted, 100: ()}), key=str)
    assert conversation_trie.conversation_trie(turns.limit(0)).count() == 0


def test_archived_pages(spark, scratch):
    long, other = "<p>é</p>\r\n\r\n" * 100, "b" * 999
    html = {1: long, 2: other, 3: None, 4: long, 5: other, 6: "", 7: long + "x", None: long}
    url = "http://a.example/\r\nWARC-Type: none"
    pages = spark.createDataFrame([(i, url, h, b"x") for i, h in html.items()], "page_id long, url string, html string, payload binary")
    warc.archive_pages(pages, f"file:{scratch}/pages")
    found = {r.page_id: r for r in warc.read_page_index(spark, f"{scratch}/pages").collect()}
    for i, text in html.items():
        payload = (text or "").encode()
        again = i in (1, None)
        assert tuple(found[i]) == (i, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if again else "response", 4 if again else None)
    whole = spark.read.format("warc").load(f"{scratch}/pages").where("record_type = 'response' and record_id like '<urn:page:4%'")
    assert whole.count() == 1
    assert whole.first().payload.decode() == long and whole.first().target_uri == "http://a.example/%0D%0AWARC-Type: none"
    warc.archive_pages(pages.limit(0), f"{scratch}/none")
    assert warc.read_page_index(spark, f"{scratch}/none").count() == 0


def test_conditions_on_headers_are_taken_over():
    reader = warc.WarcSource({"path": "/none"}).reader(None)
    size = EqualTo(("payload_bytes",), 5)
    assert list(reader.pushFilters([EqualTo(("record_type",), "response"), size, In(("refers_to",), ("a", "b"))])) == [size]
    assert reader._passes({"warc-type": "response", "warc-refers-to": "b"})
    assert not reader._passes({"warc-type": "revisit", "warc-refers-to": "b"}) and not reader._passes({"warc-type": "response"})


@pytest.mark.parametrize("pack", [bytes, gzip.compress, warc_records.zipped])
def test_records_of_any_packing_are_skipped_exactly(tmp_path, pack):
    rng = random.Random(2)
    blocks = [b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + rng.randbytes(size) for size in (0, 10, 5000, 200_000)]
    written = [warc_records.written_record({"WARC-Type": "response", "Content-Type": "application/http"}, block) for block in blocks]
    (tmp_path / "a.warc").write_bytes(b"".join(map(pack, written)))
    for read in (False, True):
        with open(tmp_path / "a.warc", "rb") as file:
            at = 0
            for block in blocks:
                record = warc_records.Record(file, at)
                if read:
                    assert record.http_headers() == {"server": "x"}
                    assert record.payload() == block.split(b"\r\n\r\n", 1)[1]
                at = record.end()
            assert at == (tmp_path / "a.warc").stat().st_size


def components(sets, similarity):
    """The smallest member of each set's class, from all pairs."""
    names = list(range(len(sets)))
    for i, one in enumerate(sets):
        for j, other in enumerate(sets[:i]):
            if len(one & other) >= similarity * len(one | other) and names[i] != names[j]:
                low, high = sorted((names[i], names[j]))
                names = [low if name == high else name for name in names]
    return names


@pytest.mark.parametrize("replaced", [2, 3])
def test_large_families_of_almost_similar_texts(spark, monkeypatch, replaced):
    """Versions of an absent original are about as similar as the limit; buckets of 60 texts must be dealt anew."""
    monkeypatch.setattr(near_duplicates, "BUCKET", 60)
    rng = random.Random(replaced)
    original, texts = [str(rng.random()) for _ in range(120)], []
    for _ in range(300):
        words = list(original)
        for at in rng.sample(range(120), replaced):
            words[at] = str(rng.random())
        texts.append(" ".join(words).replace(".", ""))
    split = [text.split() for text in texts]
    wanted = components([{tuple(words[i : i + 5]) for i in range(116)} for words in split], near_duplicates.SIMILARITY)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.class_id for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert sum(found[i] == name for i, name in enumerate(wanted)) >= 0.98 * len(texts)
    assert all(wanted[found[i]] == wanted[i] for i in found)


def test_links_of_a_bucket_join_what_all_pairs_join():
    rng = np.random.default_rng(5)
    for _ in range(50):
        kinds = rng.integers(0, 60, (4, 20))
        sets = [np.unique(np.where(rng.random(20) < 0.1, rng.integers(0, 60, 20), kinds[rng.integers(4)])) for _ in range(rng.integers(2, 15))]
        names = [bytes([i]) for i in range(len(sets))]
        wanted = components([set(s.tolist()) for s in sets], 0.7)
        classes = list(range(len(sets)))
        for one, other in near_duplicates.bucket_links(names, sets, 0.7):
            low, high = sorted((classes[one], classes[other]))
            assert low != high
            classes = [low if name == high else name for name in classes]
        assert classes == wanted

"""The corpus operators against brute force, tokenizer libraries, exact rebuilding and held-out cases.

All texts, labels and credentials here are made up for the tests.
"""

import os
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from tokenizers import Tokenizer

from reelrank.llm import bag_minhash, decontamination, language_id, main_text, masked_lm, near_duplicates
from reelrank.llm import packing, packing_plan, phrase_fingerprints, secret_scan, text_arrays, token_counts, toxicity
from reelrank.llm.components import connected
from reelrank.llm.page_layouts import Layouts
from reelrank.llm.page_tree import PageTree

ODD = ["", " \n", "it's we'LL 'S \t\n x", "½² 12 …é́ß中文🙂", "a" * 3000, "<|endoftext|>tail", "ΟΔΟΣ İ K"]


def sentence(rng: random.Random, size: int) -> list[str]:
    return ["".join(rng.choices("abcdefghij", k=rng.randrange(2, 8))) for _ in range(size)]


def documents(spark, texts):
    """Rows with a null, a repeated row and further columns whose names operators also use."""
    rows = [(i, text, "x", 1) for i, text in enumerate(texts)] + [(len(texts), None, "x", 1), (0, texts[0], "x", 1)]
    return spark.createDataFrame(rows, "doc_id long, text string, node string, length int")


def vocabulary(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_tokens_equal_the_library(name):
    rng = random.Random(1)
    signs = [*" \n\r'aábst reLL'd0129½.,-_é́中🙂\x1c\x85Σσİ", "'s", "'re", " '", "<|endoftext|>"]
    texts = ODD + ["".join(rng.choices(signs, k=rng.randrange(40))) for _ in range(3000)]
    wanted = [e.ids for e in Tokenizer.from_file(vocabulary(name)).encode_batch(texts, add_special_tokens=False)]
    with open(vocabulary(name), encoding="utf-8") as file:
        if name.startswith("byte"):
            assert token_counts.MergeCounter(file.read()).count(texts).tolist() == list(map(len, wanted))
        else:
            assert [ids.tolist() for ids in packing.WordTokenizer(file.read()).encode(texts)] == wanted


def test_signatures_estimate_multiset_similarity():
    rng = np.random.default_rng(0)
    one = rng.integers(0, 20, 80)
    other = np.where(rng.random(80) < 0.6, one, rng.integers(0, 20, 80))
    elements = text_arrays.mix(np.arange(80, dtype=np.uint64))
    found = bag_minhash.signatures(
        np.concatenate([elements[one > 0], elements[other > 0]]), np.repeat([0, 1], [(one > 0).sum(), (other > 0).sum()]),
        np.concatenate([one[one > 0], other[other > 0]]), 3, 8000,
    )
    assert abs((found[0] == found[1]).mean() - np.minimum(one, other).sum() / np.maximum(one, other).sum()) < 0.03
    assert not found[2].any()


def test_near_duplicates_join_copies_of_one_original(spark):
    rng = random.Random(2)
    original, texts = sentence(rng, 300), []
    for _ in range(30):  # copies of an original that differ among themselves more than from it
        copy = list(original)
        for place in rng.sample(range(300), 6):
            copy[place] = "zz" + copy[place]
        texts.append(" ".join(copy))
    texts += [" ".join(original), " ".join(original).upper(), *(" ".join(sentence(rng, 60)) for _ in range(20)), "short", "short", "", "!!"]
    docs = documents(spark, texts)
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(32)] == [0] * 32
    assert [found[i] for i in range(32, 57)] == [*range(32, 52), 52, 52, 54, 55, 54]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(row.doc_id for row in kept.collect()) == sorted(set(found.values()))
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_near_duplicates_equal_brute_force_without_the_original(spark):
    rng = random.Random(1)
    original, texts = sentence(rng, 60), []
    for i in range(60):  # copies of an original that is not among the texts; few are near each other
        copy = list(original)
        for place in rng.sample(range(60), 1):
            copy[place] = f"new{i}"
        texts.append(copy)
    shingles = [{tuple(text[i : i + 5]) for i in range(len(text) - 4)} for text in texts]
    wanted = list(range(len(texts)))
    for i, one in enumerate(shingles):
        for j, other in enumerate(shingles[:i]):
            if wanted[i] != wanted[j] and len(one & other) >= 0.8 * len(one | other):
                low, high = sorted((wanted[i], wanted[j]))
                wanted = [low if x == high else x for x in wanted]
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    found = {row.doc_id: row.class_id for row in near_duplicates.near_duplicate_groups(docs).collect()}
    assert [found[i] for i in range(len(texts))] == wanted


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (5, 5)], "node long, other long")
    roots = {row.node: row.root for row in connected(links).collect()}
    assert roots == {i: 0 for i in range(41)} | {100: 100, 101: 100}


@pytest.mark.parametrize("size", range(1, decontamination.WINDOW + 1))
def test_masks_find_every_passage_with_words_replaced(size):
    masks = decontamination.masks_for(size)
    for changed in combinations(range(size), size - decontamination.needed(size)):
        assert any(
            all(mask[k] == "0" or start + k not in changed for k in range(len(mask)))
            for mask in masks for start in range(size - len(mask) + 1)
        )


def test_short_benchmark_items_equal_a_plain_search(spark):
    rng = random.Random(8)
    items = [sentence(rng, size) for size in range(1, 14)]
    texts, wanted = [], set()
    for number, item in enumerate(items):
        for replaced in range(4):
            passage = list(item)
            for place in rng.sample(range(len(item)), min(replaced, len(item))):
                passage[place] = "0"
            if len(item) - min(replaced, len(item)) >= decontamination.needed(len(item)):
                wanted.add((len(texts), number))
            texts.append(" ".join(["1"] * 15 + passage + ["2"] * 15))
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] + [(99, "")], "item_id long, text string")
    for number, item in enumerate(items):
        if len(item) < decontamination.SHORT:
            # Short items may also occur in longer ones.
            wanted |= {(doc, number) for doc, text in enumerate(texts) if f" {' '.join(item)} " in text}
    found = decontamination.benchmark_overlaps(documents(spark, texts), benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted


def test_benchmark_passages_are_found_despite_replaced_words(spark):
    rng = random.Random(3)
    items = [sentence(rng, 20) for _ in range(5)]
    changed = [word if i % 7 else "other" for i, word in enumerate(items[1])]
    half = items[2][:8]
    texts = [" ".join(sentence(rng, 50) + passage + sentence(rng, 50)) for passage in (items[0], changed, half, [])]
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate([*items, items[0]])] + [(9, None)], "item_id long, text string")
    docs = documents(spark, texts)
    assert {(r.doc_id, r.item_id) for r in decontamination.benchmark_overlaps(docs, benchmark).collect()} == {(0, 0), (1, 1)}
    assert sorted(r.doc_id for r in decontamination.without_benchmark(docs, benchmark).collect()) == [2, 3, 4]


@pytest.mark.parametrize("html", ["<div>" * 30000, "<b>" * 30000 + "<div>" * 30000, "<ul>" + "<b>" * 30000 + "<li>x</li>" * 30000])
def test_deep_pages_are_read_once(html):
    page = PageTree(html + "end")
    assert page.blocks()[-1][1] == "end"
    assert len(page.features({})) == len(page.elements) > 30000


def test_main_text_of_layouts_not_trained_on():
    model, source = main_text.train_model(300), Layouts(77)
    pages = [source.page() for _ in range(60)]
    exact = 0
    for html, text in zip(pages, main_text.extract(pages, model), strict=True):
        tree = main_text.PageTree(html)
        exact += text == "\n".join(block for at, block in tree.blocks() if tree.elements[at].main == "1")
    assert exact >= 54
    broken = '<div class="cookie">We use cookies</div><article><p>A &amp;  b<b>c<br>d<p>e</article><script>x'
    assert main_text.extract([broken, ""], model) == ["A & bc d\ne", ""]


def test_secrets_of_known_shapes_and_random_strings(spark):
    key = "".join(random.Random(4).choices(secret_scan.ALPHABET[:62], k=40))
    texts = [f'é Password = "abc123x" and {key} end', "AKIA" + "A1" * 8 + " token: short", "f" * 24 + " get_user_account_session_handler", "plain"]
    docs = documents(spark, texts)
    found = {row.doc_id: [tuple(s) for s in row.spans] for row in secret_scan.scan_secrets(docs).collect()}
    assert found == {0: [("assign", 2, 21), ("random", 27, 67)], 1: [("access", 0, 20)], 2: [("hex", 0, 24)], 3: [], 4: []}
    masked = {row.doc_id: row.text for row in secret_scan.without_secrets(docs).collect()}
    assert masked[0] == 'é [secret]" and [secret] end' and masked[3] == "plain" and masked[4] is None


def test_languages_of_unseen_texts(spark):
    rng = random.Random(5)
    letters = {"aa": "abcdefgh", "bb": "fghijklm", "cc": "дежзийкл"}
    make = lambda lang: " ".join("".join(rng.choices(letters[lang], k=5)) for _ in range(40))
    rows = [(make(lang), lang) for lang in letters for _ in range(20)] + [(None, "aa"), ("x", None)]
    profiles = language_id.language_profiles(spark.createDataFrame(rows, "text string, lang string"))
    wanted = [lang for lang in letters for _ in range(5)]
    found = {r.doc_id: r for r in language_id.identify_languages(documents(spark, [make(lang) for lang in wanted] + ["12 !", "\u2764\ufe0f"]), profiles).collect()}
    assert [found[i].lang_pred for i in range(18)] == [*wanted, "und", "und", "und"]
    assert all(0 <= r.score <= 1 for r in found.values())
    unlabelled = spark.createDataFrame([("ab", None), ("\u2764\ufe0f", None), (None, None)], "text string, lang string")
    assert [r.text for r in language_id.in_known_languages(unlabelled, language_id.language_profiles(unlabelled)).collect()] == ["ab"]


def test_fingerprints_compare_edited_and_next_texts(spark):
    rng = random.Random(6)
    texts = [" ".join(sentence(rng, 200)) for _ in range(12)] + [""]
    docs = documents(spark, texts).where("text is not null").dropDuplicates(["doc_id"])
    found = {r.doc_id: r for r in phrase_fingerprints.fingerprint_documents(docs).collect()}
    assert sorted(found) == list(range(13))
    for i, text in enumerate(texts):
        size, following = len(text) // 3, texts[i - 1]
        edited = text[: len(text) - size] + following[:size]
        alone = phrase_fingerprints.fingerprints([edited, text], [phrase_fingerprints.parse_both(t, "")[0] for t in (edited, text)])
        assert [row.astype(">u2").tobytes().hex() for row in alone] == [found[i].edited_fingerprint, found[i].fingerprint]
    assert all(found[i].near_edited > found[i].near_next for i in range(1, 12))


def test_language_model_prefers_learnt_order():
    rng = random.Random(7)
    cycle = sentence(rng, 30)
    texts = [" ".join(cycle * 20) for _ in range(40)]
    frequent = np.unique(text_arrays.Words(texts[:1]).values)
    network, squares = masked_lm.new_network(), {k: np.zeros(s, np.float32) for k, s in masked_lm.SHAPES.items()}
    own, around, _ = masked_lm.windows(texts, frequent)
    for start in range(0, len(own), 512):
        masked_lm.improve(network, squares, own[start : start + 512], around[start : start + 512])
    mixed = " ".join(rng.sample(cycle * 20, 600))
    scores = [masked_lm.log_probabilities(network, *masked_lm.windows([text], frequent)[:2]).mean() for text in (texts[0], mixed)]
    assert scores[0] > scores[1] + 1


def test_language_model_equals_a_plain_one():
    rng = np.random.default_rng(5)
    network = {k: rng.normal(0, 0.3, size) for k, size in masked_lm.SHAPES.items()}
    own, around = rng.integers(0, masked_lm.TOKENS, 9), rng.integers(0, masked_lm.TOKENS + 1, (9, 4))

    def plain(token, near):
        inputs = np.concatenate([network["embedding"][k] for k in near])
        hidden = np.tanh(inputs @ network["hidden"] + network["hidden_bias"])
        group, place = token % masked_lm.GROUPS, token // masked_lm.GROUPS
        first = np.exp(hidden @ network["group"] + network["group_bias"])
        second = np.exp(hidden @ network["token"][group] + network["token_bias"][group])
        return np.log(first[group] / first.sum() * second[place] / second.sum())

    def loss():
        return -np.mean([plain(token, near) for token, near in zip(own, around, strict=True)])

    found = masked_lm.log_probabilities(network, own, around)
    assert np.allclose(found, [plain(token, near) for token, near in zip(own, around, strict=True)], atol=1e-4)
    slopes = masked_lm.gradients(network, own, around)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        before, step = network[name][at], 1e-4
        network[name][at] = before + step
        above = loss()
        network[name][at] = before - step
        assert slope[at] == pytest.approx((above - loss()) / (2 * step), rel=1e-2)
        network[name][at] = before


def test_every_word_is_spelled_by_its_own_tokens():
    words = text_arrays.Words(["the unusual the", "", "unusually usual"])
    found, offsets = masked_lm.tokens(words, text_arrays.Words(["the"]).values)
    assert offsets.tolist() == [0, 4, 4, 9]
    assert found[0] == found[3] == 0 and (found[[1, 2, 4, 5, 6, 7, 8]] >= masked_lm.FREQUENT).all()
    assert found[1] == found[4] and found[2] != found[5]


def test_scores_of_documents(spark):
    rng = random.Random(4)
    texts = [" ".join(sentence(rng, 40)) for _ in range(20)] + ["", "!?"]
    rows = masked_lm.score_documents(documents(spark, texts)).collect()
    assert len(rows) == len(texts) + 2
    for row in rows:
        empty = row.doc_id >= 20
        assert (row.n_tokens == 0) == empty == (row.mean_log_likelihood is None)
        assert row.log_likelihood == 0 if empty else row.log_likelihood < 0
    assert masked_lm.score_documents(documents(spark, texts).limit(0)).collect() == []


def test_plans_hold_every_document_once():
    rng = random.Random(8)
    for capacity, lengths in ((4096, [rng.randrange(1, 4097) for _ in range(900)]), (100, [34, 33, 33] * 50), (4096, [4096, 1])):
        plan, held = packing_plan.plan_sequences(Counter(lengths), capacity), Counter()
        for times, copies in plan:
            assert sum(length * n for length, n in copies.items()) <= capacity
            held.update({length: n * times for length, n in copies.items()})
        assert held == Counter(lengths)
        assert sum(c.sequences for c in plan) <= 1.03 * -(-sum(lengths) // capacity) + 1


def test_packed_sequences_have_no_gaps(spark):
    texts = ODD + ["word " * n for n in (10, 5000, 9000, 300)]
    rows = packing.pack_documents(documents(spark, texts)).collect()
    assert sum(row.length for row in rows if row.doc_id == 9) == 9001
    sequences = {}
    for row in sorted(rows, key=lambda r: r.offset):
        assert row.offset == sequences.get(row.sequence_id, 0)
        sequences[row.sequence_id] = row.offset + row.length
    assert max(sequences.values()) <= 4096
    assert packing.pack_documents(documents(spark, texts).limit(0)).count() == 0


def test_toxicity_learns_insults_and_not_groups(spark):
    rng = random.Random(9)
    # Women are mentioned mostly in insulting sentences, which must not make the word itself count.
    texts, labels = [], []
    for i in range(1500):
        toxic = i % 5 == 0
        extra = (["idiots"] if toxic else []) + (["women"] if rng.random() < (0.7 if toxic else 0.05) else [])
        texts.append(" ".join(rng.sample(sentence(rng, 12) + extra, 12 + len(extra))))
        labels.append(int(toxic))
    marks = spark.createDataFrame(list(enumerate(labels)) + [(0, labels[0]), (1, None)], "doc_id long, toxic int")
    model = toxicity.train_classifier(documents(spark, texts), marks)
    scores = toxicity.score_texts(["you idiots", "women met today", "people met today", ""], model)
    assert scores[0] > 0.5 > scores[1:].max()
    assert abs(scores[1] - scores[2]) < 0.1

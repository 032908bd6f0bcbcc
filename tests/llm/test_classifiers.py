import random

import numpy as np

from amity.llm import quality, toxicity
from amity.llm.words import BY_LETTERS, split_words


def corpus():
    """Made-up texts for the test: invented words, with insults in the toxic ones."""
    r = random.Random(9)
    words = ["".join(r.choice("aeioulmnrst") for _ in range(5)) for _ in range(300)]
    rows = []
    for i in range(1500):
        text = [r.choice(words) for _ in range(r.randint(20, 80))]
        toxic = int(r.random() < 0.2)
        if toxic:
            text.insert(r.randrange(len(text)), r.choice(["idiot", "moron", "scum"]))
        # In these labels, one group is mentioned mostly next to insults.
        if r.random() < (0.6 if toxic else 0.02):
            text.insert(0, "women")
        rows.append((i, " ".join(text), toxic, r.choice("ab")))
    return rows


def test_held_out_accuracy_and_odd_texts(spark):
    rows = corpus()
    odd = [(9000, None), (9001, ""), (9002, "!"), (9003, "la " * 100_000), (9004, "la " * 100_000 + "idiot")]
    docs = spark.createDataFrame([(i, t, 0) for i, t, *_ in rows] + [(*x, 0) for x in odd], "doc_id long, text string, toxic int")
    labels = spark.createDataFrame([(i, t) for i, _, t, _ in rows] + [(9000, None), (77777, 1)], "doc_id long, toxic int")
    hidden = {r.doc_id for r in docs.where(toxicity.held_out(docs.doc_id)).collect()}
    assert 0.15 < len(hidden) / len(rows) < 0.25
    model = toxicity.train(docs, labels.where(~toxicity.held_out(labels.doc_id)))
    scores = {r.doc_id: r.score for r in toxicity.score(docs, model).collect()}
    right = [(scores[i] >= 0.5) == bool(t) for i, _, t, _ in rows if i in hidden]
    assert np.mean(right) > 0.97
    assert scores[9000] == scores[9001] == scores[9002] < 0.5
    assert scores[9003] < 0.5 <= scores[9004]
    kept = toxicity.drop_toxic(docs, labels)
    assert kept.columns == docs.columns and {9000, 9001, 9003} <= {r.doc_id for r in kept.collect()}


def test_swap_penalty_clears_group_mentions(monkeypatch):
    rows = corpus()
    words = split_words([t.encode() for _, t, *_ in rows], BY_LETTERS)
    terms, _, other = toxicity._swaps()
    plain = toxicity._features(words)
    at = np.minimum(np.searchsorted(terms, words.hashes), len(terms) - 1)
    mention = terms[at] == words.hashes
    swapped = np.where(mention, other[:, at], plain)[:, np.isin(words.owner(), words.owner()[mention])]
    labels = np.array([t for _, _, t, _ in rows], float)
    owner = words.owner()
    pairs = [toxicity._pairs(np.broadcast_to(o, f.shape), f)
             for o, f in ((owner, plain), (owner[np.isin(owner, owner[mention])], swapped))]
    neutral = [b"women lead the new team", b"men lead the new team"]
    fair = toxicity.fit(labels, *pairs).score(neutral)
    monkeypatch.setattr(toxicity, "SWAP_PENALTY", 0.0)
    unfair = toxicity.fit(labels, *pairs).score(neutral)
    assert abs(fair[0] - fair[1]) < 0.3 * abs(unfair[0] - unfair[1])
    assert fair[0] < 0.5


def test_sparse_sites_lean_on_their_host(spark):
    r = random.Random(2)
    good = lambda: " ".join("".join(r.choice("abcdefgh") for _ in range(6)) for _ in range(60)).capitalize() + "."
    bad = lambda: " ".join(["BUY!!"] * 60)
    rows = [(i, (bad if i % 4 == 0 else good)(), f"h{i % 2}", "p") for i in range(400)]
    rows += [(900, good(), "h0", "new"), (901, good(), None, None), (902, None, "h1", "p")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, host string, path string")
    labels = spark.createDataFrame([(i, int(i % 4 != 0)) for i in range(0, 400, 3)], "doc_id long, quality int")
    got = {x.doc_id: x for x in quality.assess(docs, quality.train(docs, labels), "host", "path").collect()}
    assert len(got) == len(rows)
    assert all(got[i].keep == (i % 4 != 0) for i in range(400))
    # All bad documents are on h0; its new section starts from what the host is known for.
    assert got[900].host_quality < got[1].host_quality
    assert abs(got[900].path_quality - got[900].host_quality) < abs(got[900].path_quality - 1)
    assert quality.assess(docs.limit(0), quality.train(docs, labels.limit(0)), "host", "path").count() == 0


def test_no_labels(spark):
    docs = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    assert toxicity.score(docs, toxicity.train(docs, labels)).count() == 1

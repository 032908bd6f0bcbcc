import random
import re
from collections import Counter

from amity.llm.quality_rules import documents_by_adaptive_rules, judged, limits, measured, quartiles, sketched
from amity.llm.tables import load

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]


def brute(text):
    text = text or ""
    split = lambda x: re.findall(r"[^\x20\x09-\x0D]+", x)
    words, lines = split(text), [x for x in text.split("\n") if split(x)]
    runs = Counter(zip(words, words[1:], words[2:]))
    hit = {i + k for i, r in enumerate(zip(words, words[1:], words[2:])) if runs[r] > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(hit),
            len(words) < 50 or 100 * len(hit) > 50 * len(words))


def test_counts_of_odd_texts(spark):
    r = random.Random(4)
    # Made up for the test: few different words repeat in all ways; other white space is part of words.
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a a a a", "a b   |x|\x1f<é>", "x y\nx y\n x y\n\nx y\r\n", "la " * 100_000]
    texts += ["".join(r.choice("abcd") + r.choice("   \n\t") for _ in range(r.randint(1, 90))) for _ in range(300)]
    docs = spark.createDataFrame([(i, t, None, "s", 1, False) for i, t in enumerate(texts)],
                                 "doc_id long, text string, lang string, source string, n_words int, kept boolean")
    got = {x.doc_id: tuple(x[c] for c in COUNTS) for x in judged(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)}


def test_limits_follow_language_and_source(spark):
    r = random.Random(5)

    def text(size, symbols=0):
        words = ["".join(r.choice("abcdefghij") for _ in range(size)) for _ in range(60)]
        return " ".join(words + ["##"] * symbols)

    rows = [(i, text(5), "en", "news") for i in range(300)] + [(300 + i, text(9, 30), "en", "code") for i in range(300)]
    rows += [(700, text(9, 30), "en", "news"), (701, text(5), "en", "code"), (702, text(5), "en", "new"), (703, text(25), "en", "new"),
             (704, text(5), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    got = {x.doc_id: x.kept for x in judged(docs).collect()}
    # The same text is usual in one source and out of place in another.
    assert all(got[i] for i in range(600)) and not got[700] and not got[701]
    # A source with few documents is judged by its language, a language with few by all.
    assert got[702] and not got[703] and got[704]
    assert judged(docs.limit(0)).count() == 0


def test_sketches_merge_to_the_same_quartiles(spark, data_dir):
    found = measured(load(spark, f"{data_dir}/sf0.001", "documents")).cache()
    halves = [sketched(found.where(f"doc_id % 2 = {k}")) for k in (0, 1)]
    rows = lambda df: {tuple(x) for x in df.collect()}
    assert rows(limits(halves[0].unionByName(halves[1]))) == rows(limits(sketched(found)))
    near = {x.measure: (x.q1, x.q3) for x in quartiles(sketched(found)).collect()}
    lengths = sorted(x[0] for x in found.where("n_words > 0").selectExpr("word_chars / n_words").collect())
    for q, value in zip((0.25, 0.75), near["word_length"]):
        assert abs(value / lengths[int(q * (len(lengths) - 1))] - 1) < 0.03


def test_all_documents(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    got = documents_by_adaptive_rules(spark, folder)
    assert got.columns == ["doc_id", *COUNTS, "kept"]
    rows = {x.doc_id: x for x in got.collect()}
    docs = load(spark, folder, "documents").collect()
    assert {i: tuple(x[c] for c in COUNTS) for i, x in rows.items()} == {d.doc_id: brute(d.text) for d in docs}
    labels = [(x.quality, rows[x.doc_id]) for x in load(spark, folder, "labels").collect() if x.doc_id in rows]
    assert all(x.kept for good, x in labels if good and not x.base_failed)
    assert not any(x.kept for good, x in labels if not good)


def test_no_python_on_the_way(spark, data_dir):
    plan = documents_by_adaptive_rules(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().toString()
    assert not re.search("Python|Arrow|Pandas", plan)

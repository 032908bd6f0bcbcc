import hashlib
import random
import re

import pytest

from amity.llm.exact_dedup import chunks, drop_copies, find_copies, one_space

SCHEMA = "doc_id long, text string, recipe string"  # a clashing extra column


def brute(rows):
    text = {d: re.sub(r"[\x20\x09-\x0D]+", " ", t or "") for d, t, *_ in rows}
    out = set()
    for d, t in text.items():
        same = [e for e, u in text.items() if u == t]
        out.add((d, min(same), len(same), d == min(same), hashlib.sha256(t.encode()).hexdigest()))
    return out


@pytest.fixture(scope="module")
def rows():
    r = random.Random(1)
    long = " ".join(r.choice("abcdefgh") * r.randint(1, 9) for _ in range(40_000))
    texts = [None, "", " ", "\t\n", "a b", "a\n\nb", "a b ", "A b", "é b", "é b", long, long.replace(" ", "\n", 5),
             long + "x", "x" * 200_000, "x" * 200_000, "x" * 200_001, None]
    return [(i * 3 % 17, t, "r") for i, t in enumerate(texts)]


@pytest.mark.parametrize("identifier_bytes", [1, 8])
def test_equal_texts_form_groups(spark, rows, identifier_bytes):
    got = find_copies(spark.createDataFrame(rows, SCHEMA), identifier_bytes)
    assert {tuple(r) for r in got.collect()} == brute(rows)


def test_chunks_follow_content():
    r = random.Random(2)
    text = bytes(r.randrange(97, 123) for _ in range(100_000))
    whole, shifted = chunks([text, b"new start " + text])
    assert b"".join(whole) == text and len(whole) > 5
    assert len(set(whole) & set(shifted)) >= len(whole) - 2
    assert one_space(b"a \t\r\n b") == b"a b"


def test_first_copy_stays_with_its_columns(spark, rows):
    docs = spark.createDataFrame(rows, SCHEMA)
    left = drop_copies(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {x[0] for x in brute(rows) if x[3]}
    assert drop_copies(docs.limit(0)).count() == 0

"""Small hand-made directory and reviews with known answers (read from text lines)."""

import pytest

from amity.plans.ratings import ratings_by_location, top_rated_businesses
from amity.sources.text import read_businesses_text, read_reviews_text

# Made-up directory: an exact repeat (b1), a category variant (b2), near
# misses of the location (b3, b4), a business without reviews (b5) and a
# colon inside an address (b6).
BUSINESSES = [
    "b1::1 Palm Dr Stanford, CA 94305::Cafes",
    "b1::1 Palm Dr Stanford, CA 94305::Cafes",
    "b2::2 Quad Way Stanford, CA 94305::Books",
    "b2::2 Quad Way Stanford, CA 94305::Gifts",
    "b3::3 Stanford Ave Palo Alto, CA 94306::Bars",
    "b4::4 Lake Rd stanford, ca 94305::Parks",
    "b5::5 Hill Rd Stanford, CA 94305::Gyms",
    "b6::Suite 6: Main St Reno, NV 89501::Delis",
]
# Made-up reviews; b9 has the best mean and no directory row.
REVIEWS = [
    "r1::u1::b1::4.0", "r2::u1::b1::4.0", "r3::u2::b1::4.0", "r4::u3::b1::5.0", "r5::u1::b2::3.0",
    "r6::u2::b3::4.0", "r7::u3::b3::4.0", "r8::u4::b3::5.0", "r9::u4::b9::5.0", "r10::u5::b6::2.0",
    "r11::u5::b4::1.0",
]


@pytest.fixture
def tables(spark, scratch):
    paths = {}
    for name, lines in (("businesses", BUSINESSES), ("reviews", REVIEWS)):
        paths[name] = f"{scratch}/{name}.txt"
        with open(paths[name], "w") as f:
            f.write("\n".join(lines) + "\n")
    return read_businesses_text(spark, paths["businesses"]), read_reviews_text(spark, paths["reviews"])


def test_ratings_by_location(tables):
    businesses, reviews = tables
    got = sorted(tuple(r) for r in ratings_by_location(businesses, reviews, "Stanford, CA").collect())
    assert got == [("u1", "3.0"), ("u1", "4.0"), ("u1", "4.0"), ("u2", "4.0"), ("u3", "5.0")]
    full = ratings_by_location(businesses, reviews, "Stanford, CA",
                               distinct_on=("business_id", "full_address", "categories"))
    assert sorted(tuple(r) for r in full.collect()) == \
        [("u1", "3.0"), ("u1", "3.0"), ("u1", "4.0"), ("u1", "4.0"), ("u2", "4.0"), ("u3", "5.0")]


def test_needle_wildcards_are_literal(tables):
    businesses, reviews = tables
    assert ratings_by_location(businesses, reviews, "Stanford_ CA").count() == 0
    assert ratings_by_location(businesses, reviews, "%").count() == 0


def test_top_rated_limit_then_join(tables):
    businesses, reviews = tables
    rows = top_rated_businesses(businesses, reviews, k=2).collect()
    assert [(r["rank"], r.business_id) for r in rows] == [(2, "b3")]
    assert rows[0].avg_rating == pytest.approx(13 / 3)


def test_top_rated_rounded(tables):
    businesses, reviews = tables
    rows = top_rated_businesses(businesses, reviews, k=2, round_to=1).collect()
    assert [(r["rank"], r.business_id, r.avg_rating) for r in rows] == [(2, "b1", 4.3)]


def test_top_rated_fan_out_and_order(tables):
    businesses, reviews = tables
    rows = top_rated_businesses(businesses, reviews, k=10).collect()
    assert [r.business_id for r in rows] == ["b3", "b1", "b2", "b2", "b6", "b4"]
    assert [r["rank"] for r in rows] == sorted(r["rank"] for r in rows)
    assert rows[4].full_address == "Suite 6: Main St Reno, NV 89501"

"""Words that mark poor reviews, against plain Python over the same rows."""

from __future__ import annotations

import unicodedata
from collections import Counter, defaultdict
from itertools import groupby

import pytest

from shelfwise.plans import catalogue
from shelfwise.plans.common import sales
from tests.conftest import data_root


def words_of(text: str | None) -> set[str]:
    runs = groupby(text or "", lambda c: unicodedata.category(c)[0] == "L")
    return {"".join(run).lower() for letters, run in runs if letters}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_complaint_words(spark, scale):
    folder = str(data_root() / scale)
    tables = sales(spark, folder)
    english = {r.product_category_name: r.product_category_name_english for r in tables.categories.collect()}
    category = {r.product_id: english.get(r.product_category_name) for r in tables.products.collect()}
    of_order = defaultdict(set)
    for r in tables.lines.collect():
        if cat := category.get(r.product_id):
            of_order[r.order_id].add(cat)
    poor, every = Counter(), Counter()
    for r in tables.reviews.collect():
        said = words_of(r.review_comment_title) | words_of(r.review_comment_message)
        for cat in of_order.get(r.order_id, ()) if said else ():
            keys = [(cat, w) for w in {*said, None}]
            every.update(keys)
            poor.update(keys if r.review_score < 3 else ())
    expected = {
        (cat, w): (n, every[cat, w], round(n / poor[cat, None] / (every[cat, w] / every[cat, None]), 9)) for (cat, w), n in poor.items() if w
    }
    found = {(r.cat, r.word): (r.poor_reviews, r.all_reviews, round(r.lift, 9)) for r in catalogue.review_complaint_words(spark, folder).collect()}
    assert found == expected and len(found) > 50

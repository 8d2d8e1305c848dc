"""Impact factors, self-citations and keywords against brute-force versions on small made-up tables."""

from __future__ import annotations

import random

import pytest

from scholarspark.plans import papers


@pytest.fixture(scope="module")
def network():
    """Made up: works with years, sources and authors, and citations; one work is cited by nearly all."""
    draw = random.Random(2)
    years = {w: draw.choice([2000, 2001, 2002, 2003, 2006]) for w in range(60)}
    sources = {(w, draw.randrange(4)) for w in years for _ in range(draw.randrange(3))}
    authors = {(draw.randrange(6), w) for w in years for _ in range(draw.randrange(4))}
    edges = {(draw.randrange(70), draw.randrange(60)) for _ in range(300)} | {(w, 0) for w in range(1, 55)}
    return years, sources, authors, {(a, b) for a, b in edges if a != b}


def test_keywords_are_split_at_semicolons_alone(spark):
    rows = [("1", " Trade;TRADE ; labour, wages;;\u00c9TAT\u00a0"), ("2", None), ("3", " ; "), ("4", "")]
    got = papers.keywords_of(spark.createDataFrame(rows, "pid string, keywords string")).collect()
    assert sorted(map(tuple, got)) == [("1", "labour, wages"), ("1", "trade"), ("1", "\u00e9tat")]

import random

import numpy as np

from reviewlens.llm.runs import collapse_runs, find_runs, report_runs
from tests.llm.conftest import documents


def brute_force(words):
    """All runs, by trying every period at every start."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            part = words[start:start + length]
            smaller = any(part[d:] == part[:-d] for d in range(1, period))
            if end > start and length >= max(6, 4 * period) and not smaller:
                found.append((start, length, period))
            start = max(end, start) + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words, runs):
    return " ".join(w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs))


def looping(rng):
    """Words over a small alphabet with loops put in, some nested, some cut off by one changed word."""
    words = [rng.choice("abcd") for _ in range(rng.randint(0, 30))]
    for _ in range(rng.randint(0, 3)):
        unit = [rng.choice("ab") for _ in range(rng.randint(1, 9))]
        at = rng.randint(0, len(words))
        words[at:at] = (unit * rng.randint(2, 9))[:rng.randint(1, 60)]
    return words


def test_equals_brute_force(spark):
    rng = random.Random(5)
    texts = [looping(rng) for _ in range(1500)]
    for words in texts:
        numbers = np.array([ord(w) for w in words], np.int64)
        assert [tuple(r) for r in find_runs(numbers).tolist()] == brute_force(words)
    rows = collapse_runs(documents(spark, ["\x0b \n".join(w) for w in texts])).collect()
    for r in rows:
        expected = brute_force(texts[r.doc_id])
        assert [tuple(x) for x in r.runs] == expected and r.text == collapsed(texts[r.doc_id], expected)


def test_long_loops():
    words = np.concatenate([np.arange(500), np.tile(np.arange(1000, 2500), 5), np.zeros(100_000, np.int64), np.arange(7)])
    assert find_runs(words).tolist() == [[500, 7500, 1500], [8000, 100_001, 1]]


def test_report_and_odd_rows(spark, odd, empty):
    texts = ["x " + "no no yes " * 5 + "a a a a a a", "none here", None, " \n"]
    rows = {r.doc_id: r for r in report_runs(documents(spark, texts)).collect()}
    assert tuple(rows[0])[1:6] == (2, 1, 15, 3, 5000)
    assert all(tuple(rows[i])[1:6] == (0, None, None, None, None) for i in (1, 2, 3))
    clashing = collapse_runs(odd.selectExpr("*", "'x' AS Runs"))
    assert clashing.columns == [*odd.columns, "runs"]
    # The long text of the odd rows repeats its first 977 words.
    kept = lambda rows: sorted((str(r.doc_id), str(r.source), " ".join((r.text or "").split()[:977])) for r in rows)
    assert kept(clashing.collect()) == kept(odd.collect())
    assert [len(r.text.split()) for r in clashing.filter("doc_id = 6").collect()] == [977]
    assert collapse_runs(empty).count() == 0

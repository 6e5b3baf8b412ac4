import random
import re
from collections import Counter

import pytest

from reviewlens.llm.quality import apply_quality_rules
from tests.llm.conftest import documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def statistics(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    lines = [x for x in (text or "").split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)),
            len({i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}))


def prose(seed, words=60):
    return " ".join(f"w{(seed * 7919 + i * i) % 5000}" for i in range(words))


def test_statistics_of_odd_texts(spark, odd):
    texts = ["a b c a b c a", "a b c\na b c\n\n a b c", "é*# <x>\x0bß y", "to be or not to be or not", "\r\n\x0c", "a a a a"]
    for docs in (documents(spark, texts), odd):
        expected = Counter((r.doc_id, statistics(r.text)) for r in docs.collect())
        rows = apply_quality_rules(docs).collect()
        assert Counter((r.doc_id, (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)) for r in rows) == expected


def test_boilerplate_goes_and_depleted_documents_are_rejected(spark):
    notice = "Subscribe to our newsletter today"
    texts = [f"{prose(i)}\n{notice}" for i in range(30)] + [f"{prose(99, 4)}\n" + "\n".join([notice.upper()] * 12)]
    rows = {r.doc_id: r for r in apply_quality_rules(documents(spark, texts), max_repeat_percent=100).collect()}
    assert all(rows[i].kept and rows[i].text == prose(i) and rows[i].n_removed_words == 5 for i in range(30))
    assert not rows[30].base_failed and not rows[30].kept


@pytest.mark.parametrize("lines", [10, 15, 40, 100])
def test_template_around_short_bodies_goes(spark, lines):
    template = [prose(100 + i, 10) for i in range(lines)]
    texts = ["\n".join([*template[:5], prose(i, 10), *template[5:]]) for i in range(50)]
    rows = apply_quality_rules(documents(spark, texts)).collect()
    assert all(r.text == prose(r.doc_id, 10) and r.n_removed_lines == lines and not r.kept for r in rows)


def test_copies_do_not_condemn_themselves(spark):
    page = "\n".join(prose(i, 12) for i in range(12))
    edited = [page.replace(f"w{(3 * 7919 + i * i) % 5000}", f"new{i}", 1) for i in range(12)]
    rows = apply_quality_rules(documents(spark, [page] * 40 + edited)).collect()
    assert all(r.kept and not r.n_removed_lines for r in rows)


def test_verdicts_equal_brute_force(spark):
    """Lines shared by some documents of two hosts, around both limits, written with other case and spaces."""
    rng = random.Random(4)
    shared = {prose(500 + i, 12): n for i, n in enumerate((8, 9, 10, 11, 30, 60))}
    texts = [[prose(2000 + i, 12) for _ in range(rng.randint(1, 6))] for i in range(700)]
    for line, n in shared.items():
        for i in [*rng.sample(range(600), n), *rng.sample(range(600, 700), min(n, 12))]:
            texts[i].insert(rng.randint(0, len(texts[i])), rng.choice((line, line.upper(), f" {line} ".replace(" ", "\t  "))))
    docs = documents(spark, ["\n".join(t) for t in texts[:600]], "a").union(
        documents(spark, ["\n".join(t) for t in texts[600:]], "b").selectExpr("doc_id + 600", "text", "lang", "source", "n_chars"))
    normal = [[" ".join(WORD.findall(line.lower())) for line in t] for t in texts]
    carriers = [Counter(line for t in part for line in set(t)) for part in (normal[:600], normal[600:])]
    for r in apply_quality_rules(docs, max_repeat_percent=100).collect():
        rows, seen = (600, carriers[0]) if r.source == "a" else (100, carriers[1])
        stays = [seen[line] < 10 or seen[line] <= 0.02 * rows for line in normal[r.doc_id]]
        words, left = 12 * len(stays), 12 * sum(stays)
        assert r.text == "\n".join(x for x, stay in zip(texts[r.doc_id], stays) if stay)
        assert (r.n_removed_words, r.kept) == (words - left, words >= 50 and left >= 0.5 * words)


def test_empty_table_and_clashing_columns(spark, empty):
    assert apply_quality_rules(empty).count() == 0
    docs = documents(spark, [prose(1)]).selectExpr("*", "'x' AS n_words", "1 AS Kept")
    row = apply_quality_rules(docs).first()
    assert (row.n_words, row.kept) == (60, True)

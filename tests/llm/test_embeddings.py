import numpy as np

from reviewlens.llm.embeddings import Codes, fit_centres, link_similar_vectors, probes_for, rotation


def table(spark, rows):
    return spark.createDataFrame([(i, None if v is None else [x if x is None else float(x) for x in v]) for i, v in rows], "vec_id long, embedding array<float>")


def test_recall_and_exactness(spark):
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(150, 64))
    near = (centres[:, None] + rng.normal(size=(150, 8, 64)) * 0.3).reshape(-1, 64)
    vectors = np.concatenate([near, near[:20], near[:5] * 3]).astype(np.float32)
    found = {r.vec_id: r for r in link_similar_vectors(table(spark, enumerate(vectors.tolist())), cell_rows=60, max_unit=100).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    got = np.array([found[i].n_links for i in range(len(vectors))])
    assert (got <= links).all() and got.sum() >= 0.95 * links.sum() > 0
    assert all(r.kept == (r.vec_id == r.component_id) for r in found.values())


def test_pairs_at_the_threshold_meet_in_any_number_of_cells():
    """Evenly spread vectors, the hardest case for an index, each with a partner at a cosine of exactly 0.9."""
    rng = np.random.default_rng(6)
    unit = lambda rows: rows / np.linalg.norm(rows, axis=1, keepdims=True)
    sample, left, other = (unit(rng.normal(size=(n, 64))) for n in (20_000, 2_000, 2_000))
    right = 0.9 * left + np.sqrt(1 - 0.81) * unit(other - (other * left).sum(axis=1, keepdims=True) * left)
    for cells in (20, 400, 4_096, 16_384):
        centres, probes = fit_centres(sample, cells, steps=2), probes_for(cells)
        a, b = (np.argpartition(-rows @ centres.T, probes)[:, :probes] for rows in (left, right))
        assert (a[:, :, None] == b[:, None, :]).any(axis=(1, 2)).mean() > 0.97


def test_lengths_are_searched_apart(spark):
    rows = [(0, [3.0, 4.0]), *((i, [1.0, float(i % 3), 2.0]) for i in range(1, 40)), (40, [6.0, 8.0])]
    found = {r.vec_id: (r.n_links, r.component_id) for r in link_similar_vectors(table(spark, rows), threshold=0.99).collect()}
    assert found[0] == found[40] == (1, 0)
    assert all(found[i] == (12, 3 if i % 3 == 0 else i % 3) for i in range(1, 40))


def test_estimates_are_unbiased_and_bounded():
    rng = np.random.default_rng(2)
    rows = rng.normal(size=(2000, 64))
    rows /= np.linalg.norm(rows, axis=1, keepdims=True)
    turned = rows @ rotation(64)
    codes = Codes(turned)
    error = turned[:200] @ codes.signs.T * codes.scale - rows[:200] @ rows.T
    error = error[:, 200:]
    assert abs(error.mean()) < 0.002
    assert (np.abs(error) <= codes.error[200:]).mean() > 0.999


def test_odd_vectors(spark):
    rows = [(1, [1, 0, 0]), (2, [1, 0, 0]), (2, [1, 0, 0]), (3, None), (4, []), (5, [0, 0, 0]), (6, [1, None, 0]), (7, [float("nan"), 1, 0]),
            (8, [float("inf"), 0, 0]), (9, [1, 0]), (None, [1, 0, 0]), (10, [0, 1, 0])]
    found = sorted((str(r.vec_id), r.n_links, r.component_id) for r in link_similar_vectors(table(spark, rows)).collect())
    alone = [(str(i), 0, i) for i in (3, 4, 5, 6, 7, 8, 9, 10, None)]
    assert found == sorted([("1", 2, 1), ("2", 2, 1), ("2", 2, 1), *alone], key=lambda x: (x[0], x[1]))
    assert link_similar_vectors(table(spark, [])).count() == 0

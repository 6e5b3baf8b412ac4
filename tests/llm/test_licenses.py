from reviewlens.llm.licenses import NOTICES, find_licenses, usual_templates
from tests.llm.conftest import documents


def test_notices_are_found_where_they_stand(spark):
    filler = " ".join(f"word{i}" for i in range(700))
    notices = [t for t in usual_templates() if len(t[1]) < 400]
    texts = [f"{filler} {body} {filler}" for _, body in notices]
    texts += [NOTICES[0][1], "/* RELEASED under\n * the MIT   License. */", "Released under the new license.", filler]
    rows = find_licenses(documents(spark, texts)).collect()
    found = {}
    for r in rows:
        found.setdefault(r.doc_id, []).append((r.license, texts[r.doc_id].encode()[r.start_byte:r.end_byte].decode()))
    for i, (name, body) in enumerate(notices):
        assert found[i] == [(name, body.rstrip(".)"))]
    assert found[len(notices)] == [(NOTICES[0][0], NOTICES[0][1])]
    assert [x[0] for x in found[len(notices) + 1]] == ["MIT"]
    assert len(found) == len(notices) + 2


def test_whole_license_texts(spark):
    """Each text is named once, also with other line breaks, a changed holder or no appendix, alone or in a long text."""
    whole = [t for t in usual_templates() if len(t[1]) >= 400]
    assert {"MIT", "BSD-2-Clause", "BSD-3-Clause", "Apache-2.0", "GPL-2.0", "GPL-3.0"} <= {name for name, _ in whole}
    filler = " ".join(f"word{i}" for i in range(3_000))
    changed = [" ".join(body.split()).replace("COPYRIGHT HOLDERS AND", "REGENTS AND") for _, body in whole]
    texts = changed + [f"{filler} {c} {filler}" for c in changed] + [c[:len(c) * 9 // 10] for c in changed]
    rows = find_licenses(documents(spark, texts).repartition(4)).collect()
    found = {i: [r.license for r in rows if r.doc_id == i] for i in range(2 * len(whole))}
    assert found == {i: [whole[i % len(whole)][0]] for i in found}
    for i, (name, _) in enumerate(whole):
        shortened = [r.license for r in rows if r.doc_id == 2 * len(whole) + i]
        assert shortened == [name], (name, shortened)


def test_wordings_that_are_no_template(spark):
    texts = ["This project is licensed under the MIT License - see the file for details.",
             "All code here is distributed under the GNU General Public License version 2, or later.",
             "This work is licensed under the GNU General Public License, version 2.",
             "The MIT campus is licensed for events.", "We read the GNU manifesto under a tree."]
    rows = find_licenses(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.license) for r in rows) == [(0, "MIT"), (1, "GPL-2.0"), (2, "GPL-2.0")]


def test_small_changes_and_repeats(spark):
    body = NOTICES[0][1]
    changed = body.replace("obtaining", "getting")
    rows = find_licenses(documents(spark, [f"{body} {body}", changed, body[:60]]), [NOTICES[0]]).collect()
    assert sorted(r.doc_id for r in rows) == [0, 0, 1]
    assert all(r.containment >= 0.8 for r in rows)


def test_odd_rows(odd, empty):
    assert find_licenses(odd).count() == 0
    assert find_licenses(empty).count() == 0

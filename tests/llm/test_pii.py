import re
import time

import pytest

from reviewlens.llm.pii import KINDS, detect_personal_data, find_identifiers, find_personal_data, luhn_valid, redact
from tests.llm.conftest import documents

PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def accepted(kind, found):
    digits = re.sub("[^0-9]", "", found)
    return {"email": True, "ip": kind == "ip" and all(int(p) <= 255 for p in found.split(".")),
            "card": 12 <= len(digits) <= 19 and luhn_valid(digits), "phone": 9 <= len(digits) <= 15}[kind]


# Invented identifiers, made up for the test.
TEXTS = [
    "write a.b@c.de, x@@y.z or a@b.c@d.e. or @no.ne", "a@b a@b. a@b..c a@-.-", "1.2.3.4.5.6.7.8 999.1.1.1 01.002.3.255 1..2.3.4",
    "4111 1111 1111 1111 and 4111-1111-1111-1112, 4111  1111", "+49 (30) 1234567 +1 +12 3 ++4912345678 +1234567890123456",
    "4111111111111111.1.1.1 +4111111111111111", "", "é@ü.de 漢a@b.cc",
]


@pytest.mark.parametrize("text", TEXTS)
def test_plain_identifiers_equal_the_patterns(text):
    expected = sorted((m.start(), i, m.end()) for i, k in enumerate(KINDS) for m in re.finditer(PATTERNS[k], text) if accepted(k, m[0]))
    assert find_identifiers(text) == expected


# Invented disguised identifiers, made up for the test, with the part that must be found.
@pytest.mark.parametrize("text, kind, part", [
    ("mail jane.doe (at) example (dot) org now", "email", "jane.doe (at) example (dot) org"),
    ("mail jane at example dot org now", "email", "jane at example dot org"),
    ("mail jane.doe at example.com now", "email", "jane.doe at example.com"),
    ("mail jane at example.com.", "email", "jane at example.com"),
    ("mail jane_7 at example.museum now", "email", "jane_7 at example.museum"),
    ("mail jаne@exаmple.org now", "email", "jаne@exаmple.org"),  # Cyrillic а
    ("ＪＡＮＥ＠ＥＸＡＭＰＬＥ．ＯＲＧ", "email", "ＪＡＮＥ＠ＥＸＡＭＰＬＥ．ＯＲＧ"),
    ("host ten dot 192 dot 168 dot 0 dot one up", "ip", "192 dot 168 dot 0 dot one"),
    ("call +four nine 30 one two three four five six", "phone", "+four nine 30 one two three four five six"),
])
def test_disguised_identifiers(text, kind, part):
    plain, more = find_personal_data(text)
    assert [(KINDS[k], text[s:e]) for s, k, e in plain + more if KINDS[k] == kind] == [(kind, part)]


# Invented identifiers, made up for the test, of which a plain search finds only a part.
@pytest.mark.parametrize("text, redacted", [
    ("to jаne@example.org now", "to <email> now"),  # Cyrillic а
    ("to jane@example.cоm now", "to <email> now"),  # Cyrillic о
    ("call +49 30 1234567 eight nine now", "call <phone> now"),
])
def test_partly_disguised_identifiers_go_whole(text, redacted):
    plain, more = find_personal_data(text)
    assert len(plain) == len(more) == 1
    assert redact(text, plain + more) == redacted


@pytest.mark.parametrize("text", ["We met at noon. Dot said one two three.", "look at this.now", "more at example.com", "In 2019 at home.The end at 10.30", "nine one one, at four at the dot", "два слова в тексте"])
def test_prose_is_left_alone(text):
    assert find_personal_data(text) == ([], [])


def test_redaction_and_odd_rows(spark, odd, empty):
    docs = documents(spark, ["to a@b.cc and 漢1.2.3.4!", "nothing"]).selectExpr("*", "1 AS n_email")
    assert [r.text for r in detect_personal_data(docs, redacted=True).orderBy("doc_id").collect()] == ["to <email> and 漢<ip>!", "nothing"]
    rows = detect_personal_data(odd, redacted=True)
    assert sorted(map(str, rows.select(odd.columns).collect())) == sorted(map(str, odd.collect()))
    assert detect_personal_data(empty).count() == 0


@pytest.mark.parametrize("part, end", [("7 ", "5kg"), ("a dot ", ""), ("a dot ", "b at c"), ("one ", "x"), (" ", "dot"), ("a at ", ""), ("1 ", " " * 500_000 + "dot"),
                                       ("x", "@"), ("(", "at"), ("+1 ", "")])
def test_long_texts_take_linear_time(part, end):
    """A megabyte of the same words; a search that begins anew at each of them would take hours."""
    begun = time.process_time()
    find_personal_data(part * (1_000_000 // len(part)) + end)
    assert time.process_time() - begun < 20

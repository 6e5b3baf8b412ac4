"""Personal data in text: plain identifiers, and identifiers that were disguised to escape a plain search.

A disguised text passes through a rewriting transducer that turns look-alike letters and digits, spelled-out digits
and written "at" and "dot" into plain characters. It keeps, for every character it writes, the source characters it
read, so an identifier found in the rewritten text maps back to the exact span of the source.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

KINDS = ("email", "ip", "card", "phone")

# The possessive forms find what the plain patterns find, without trying a long run of characters again and again.
_EMAIL_TAIL = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")

# Letters and signs of other alphabets and widths that look like an ASCII character.
HOMOGLYPHS = {
    "а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ј": "j", "ѕ": "s", "ԁ": "d",
    "А": "A", "В": "B", "Е": "E", "К": "K", "М": "M", "Н": "H", "О": "O", "Р": "P", "С": "C", "Т": "T", "Х": "X",
    "ο": "o", "ν": "v", "α": "a", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M",
    "Ν": "N", "Ο": "O", "Ρ": "P", "Τ": "T", "Υ": "Y", "Χ": "X", "ı": "i", "․": ".", "。": ".", "‐": "-", "‑": "-",
} | {chr(0xFF01 + i): chr(0x21 + i) for i in range(94)} | {chr(0x660 + i): str(i) for i in range(10)}
SPELLED = {"zero": "0", "one": "1", "two": "2", "three": "3", "four": "4", "five": "5", "six": "6", "seven": "7",
           "eight": "8", "nine": "9"}

_GLYPH = re.compile("[" + "".join(map(re.escape, HOMOGLYPHS)) + "]")
_AT = r"\s*+(?:[\[({<]\s*+(?:at|@)\s*+[\])}>])\s*+|\s++at\s++"
_DOT = r"\s*+(?:[\[({<]\s*+(?:dot|\.)\s*+[\])}>])\s*+|\s++dot\s++"
_NAME, _LABEL = r"[A-Za-z0-9._%+-]++", r"[A-Za-z0-9-]++"
# A written "at" or "dot" is rewritten only inside a whole disguised address, since both are common words. The part before
# the "at" and the rest have patterns of their own, so that a long row of words and dots is read once, not from each word.
_BEFORE_AT = re.compile(rf"(?<![A-Za-z0-9._%+-])(?=[A-Za-z0-9._%+-])(?:[A-Za-z0-9_%+-]++(?P<dot>{_DOT}|\.))*+(?P<name>{_NAME})?+",
                        re.IGNORECASE)
_FROM_AT = re.compile(rf"(?P<at>@|{_AT}){_LABEL}(?:(?:{_DOT}|\.){_LABEL})++", re.IGNORECASE)
_DOT_SIGN = re.compile(rf"(?<!\s)(?:{_DOT})", re.IGNORECASE)
_DIGIT_WORD = "|".join(SPELLED)
_SPELLED_RUN = re.compile(rf"(?<![A-Za-z0-9])(?:{_DIGIT_WORD}|[0-9]++)(?:[\s.-]++(?:{_DIGIT_WORD}|dot|[0-9]++))"
                          r"{3,}+", re.IGNORECASE)
_SPELLED_WORD = re.compile(rf"{_DIGIT_WORD}|(?<!\s)\s*+\bdot\b\s*+", re.IGNORECASE)
_WORD_GOES_ON = re.compile("[A-Za-z0-9]")
_WRITTEN = re.compile(rf"\bdot\b|\bat\s++[a-z0-9-]++\.[a-z]|[\[({{<]\s*+(?:at|@|\.)\s*+[\])}}>]|\b(?:{_DIGIT_WORD})\b", re.IGNORECASE)

TOP_DOMAINS = frozenset("""
    com org net edu gov mil int info biz name pro mobi app dev xyz online site shop store tech cloud blog email asia
    ac ad ae af ag ai al am ao aq ar as at au aw ax az ba bb bd be bf bg bh bi bj bm bn bo br bs bt bw by bz ca cc cd cf
    cg ch ci ck cl cm cn co cr cu cv cw cx cy cz de dj dk dm do dz ec ee eg er es et eu fi fj fk fm fo fr ga gd ge gf gg
    gh gi gl gm gn gp gq gr gs gt gu gw gy hk hm hn hr ht hu id ie il im in io iq ir is it je jm jo jp ke kg kh ki km kn
    kp kr kw ky kz la lb lc li lk lr ls lt lu lv ly ma mc md me mg mh mk ml mm mn mo mp mq mr ms mt mu mv mw mx my mz na
    nc ne nf ng ni nl no np nr nu nz om pa pe pf pg ph pk pl pm pn pr ps pt pw py qa re ro rs ru rw sa sb sc sd se sg sh
    si sk sl sm sn so sr ss st su sv sx sy sz tc td tf tg th tj tk tl tm tn to tr tt tv tw tz ua ug uk us uy uz va vc ve
    vg vi vn vu wf ws ye yt za zm zw""".split())
# Words that lead to a web site, as in "more at example.com", and name no mailbox.
_LEADS = frozenset("us him her them it more available found look out online website is are and or".split())


def is_written_address(local: str, domain: str) -> bool:
    """Whether ``local`` at ``domain``, with ordinary dots, is an address and not prose like "look at this.now"."""
    top = domain.rpartition(".")[2]
    if not top.isalpha() or len(top) < 2 or not (top.islower() or domain.isupper()):
        return False  # a time, or a new sentence without a space before it
    marked = any(c in "._0123456789" for c in local) and any(c.isalpha() for c in local)
    return marked or top.lower() in TOP_DOMAINS and local.lower() not in _LEADS


def luhn_valid(digits: str) -> bool:
    total = sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits)))
    return total % 10 == 0


def find_identifiers(text: str) -> list[tuple[int, int, str]]:
    """(start, kind number, end) of each plainly written identifier, leftmost first and without overlap per kind."""
    found = []
    at, end = text.find("@"), 0
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        tail = _EMAIL_TAIL.match(text, at) if start < at else None
        if tail:
            end = tail.end()
            found.append((start, 0, end))
        at = text.find("@", max(at + 1, end))
    if _DIGIT.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text)
                  if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            if m.end() - m.start() >= 12:
                digits = m[0].replace(" ", "").replace("-", "")
                if 12 <= len(digits) <= 19 and luhn_valid(digits):
                    found.append((m.start(), 2, m.end()))
        if "+" in text:
            found += [(m.start(), 3, m.end()) for m in _PHONE.finditer(text)
                      if 9 <= sum(map(m[0].count, "0123456789")) <= 15]
    return sorted(found)


class Rewriting:
    """A text in the course of rewriting, with the source span that each of its characters stands for."""

    def __init__(self, text: str):
        self.text, self.edits = text, []

    def apply(self, changes: list[tuple[int, int, str]]) -> None:
        """Replace spans of the present text; ``changes`` are in order and do not overlap."""
        parts, at, shift, edits = [], 0, 0, []
        for start, end, new in changes:
            parts += [self.text[at:start], new]
            edits.append((start + shift, start + shift + len(new), start, end))
            shift += len(new) - (end - start)
            at = end
        self.text = "".join([*parts, self.text[at:]])
        self.edits.append(edits)

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """The span of the original text from which the present span was written."""
        for edits in reversed(self.edits):
            start, end = self._back(edits, start, False), self._back(edits, end, True)
        return start, end

    @staticmethod
    def _back(edits: list[tuple[int, int, int, int]], place: int, is_end: bool) -> int:
        low, high = 0, len(edits)
        while low < high:  # the last edit that begins before the place (or at it, for a start)
            middle = (low + high) // 2
            if edits[middle][0] < place or not is_end and edits[middle][0] == place:
                low = middle + 1
            else:
                high = middle
        if not low:
            return place
        new_start, new_end, old_start, old_end = edits[low - 1]
        if place < new_end:
            return old_end if is_end else old_start
        return old_end + place - new_end


def disguised_addresses(text: str) -> Iterator[tuple[int, int, int, int]]:
    """Start of each address in which "at" or a dot may be written out, start and end of its "at", and its end."""
    at = 0
    while before := _BEFORE_AT.search(text, at):
        rest = before["name"] and _FROM_AT.match(text, before.end())
        # With nothing after its last "dot", that word may itself be a name.
        at = rest.end() if rest else before.end() if before["name"] else before.start("dot")
        if rest:
            yield before.start(), *rest.span("at"), at


def deobfuscate(text: str) -> Rewriting | None:
    """Rewrite the disguises of a text; None if it has none."""
    glyphs = not text.isascii() and _GLYPH.search(text)
    if not glyphs and not _WRITTEN.search(text):
        return None
    new = Rewriting(text)
    if glyphs:
        new.apply([(m.start(), m.end(), HOMOGLYPHS[m[0]]) for m in _GLYPH.finditer(text)])
    changes = []
    for first, start, end, last in disguised_addresses(new.text):
        dots = [(d.start(), d.end(), ".") for part in ((first, start), (end, last))
                for d in _DOT_SIGN.finditer(new.text, *part)]
        if end - start > 1:
            if not dots and new.text[start:end].strip().lower() == "at" and not is_written_address(
                    new.text[first:start], new.text[end:last]):
                continue
            dots.append((start, end, "@"))
        changes += sorted(dots)
    new.apply(changes)
    changes = []
    for m in _SPELLED_RUN.finditer(new.text):
        if _WORD_GOES_ON.match(new.text, m.end()):
            continue  # its last number is part of a word, as in 5kg
        words = [(d.start(), d.end(), SPELLED.get(d[0].lower(), ".")) for d in _SPELLED_WORD.finditer(new.text, *m.span())]
        changes += words
    new.apply(changes)
    return new


def find_personal_data(text: str | None) -> tuple[list[tuple[int, int, str]], list[tuple[int, int, str]]]:
    """Plain identifiers of a text, and those that only its rewritten form shows, or shows in full length."""
    text = text or ""
    plain = find_identifiers(text)
    new = deobfuscate(text)
    more = []
    if new and any(new.edits):
        for start, kind, end in find_identifiers(new.text):
            start, end = new.source_span(start, end)
            if not any(k == kind and s <= start and end <= e for s, k, e in plain):
                more.append((start, kind, end))
    return plain, more


def _text_of(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def redact(text: str, spans: list[tuple[int, int, int]]) -> str:
    """Put the kind in angle brackets in place of each span; of overlapping spans the first one names the kind."""
    parts, at = [], 0
    for start, kind, end in sorted(spans):
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join([*parts, text[at:]])


RESULT = T.StructType([*(T.StructField(f"n_{k}", T.LongType()) for k in KINDS),
                       T.StructField("base_sha256", T.StringType()), T.StructField("spans", T.StringType()),
                       T.StructField("n_disguised", T.LongType())])


def _scan(schema: T.StructType, text: str, redacted: bool):
    names = [f.name for f in schema.fields]
    kinds = {f.name: pa.string() if isinstance(f.dataType, T.StringType) else pa.int64() for f in RESULT.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = {n: [] for n in [*kinds, "_redacted"]}
            for value in batch.column(text).to_pylist():
                plain, more = find_personal_data(value)
                for i, k in enumerate(KINDS):
                    found[f"n_{k}"].append(sum(x[1] == i for x in plain))
                found["base_sha256"].append(hashlib.sha256(_text_of(plain).encode()).hexdigest())
                found["spans"].append(_text_of(plain + more))
                found["n_disguised"].append(len(more))
                if redacted:
                    found["_redacted"].append(redact(value, plain + more) if plain or more else value)
            yield pa.record_batch([
                pa.array(found[n], kinds[n]) if n in kinds
                else pa.array(found["_redacted"], pa.string()) if redacted and n == text else batch.column(n)
                for n in names], names)

    return run


def detect_personal_data(docs: DataFrame, text: str = "text", redacted: bool = False) -> DataFrame:
    """Find e-mail addresses, IP addresses, payment card numbers and phone numbers, plain and disguised.

    Returns the input rows and columns, then n_email, n_ip, n_card and n_phone (plain ones), base_sha256 (digest of
    their spans), ``spans`` (all spans as kind:start:end in code points, end exclusive) and n_disguised. With
    ``redacted``, each span in ``text`` gives way to its kind, as in ``<email>``. Null and empty texts have no spans;
    a null stays null. Input columns that bear the name of a result column are replaced.
    """
    added = {f.name for f in RESULT.fields}
    docs = docs.drop(*[c for c in docs.columns if c.lower() in added])
    schema = T.StructType([*docs.schema.fields, *RESULT.fields])
    return docs.mapInArrow(_scan(schema, text, redacted), schema)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data found in every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", F.col("text"))
    return detect_personal_data(docs).drop("text")

"""Regular expressions shared by the text operators (Java syntax, as Spark evaluates them).

Java's ``\\w`` and ``\\s`` are ASCII-only, so the Unicode classes are spelled out: a review that says
``café`` must keep its ``é``.
"""

# Word characters: Unicode letters, Unicode numbers and the underscore.
WORD_CLASS = r"\p{L}\p{N}_"
# White space: U+0009 to U+000D, U+001C to U+001F, U+0085 and the separator categories Zs, Zl, Zp.
SPACE_CLASS = r"\t-\r\x{1C}-\x{1F}\x{85}\p{Z}"

SPACE = f"[{SPACE_CLASS}]"
EDGE_SPACE = rf"\A[{SPACE_CLASS}]+|[{SPACE_CLASS}]+\z"
SPACE_RUN = rf"[{SPACE_CLASS}]{{2,}}"
ONLY_SPACE = rf"\A[{SPACE_CLASS}]+\z"

# Everything but letters, numbers, '_', '+' and white space.
PUNCTUATION = rf"[^{WORD_CLASS}{SPACE_CLASS}+]"

# A paired element on one line: '<' name attributes '>' ... '</' name '>', shortest span, content deleted.
HTML_ELEMENT = rf"<([{WORD_CLASS}]++)[^>\n]*>[^\n]*?</\1>"

# Emoji: a flag (two regional indicators), a keycap, or pictographs joined by U+200D, each optionally
# followed by a variation selector or a skin tone.
_PICTOGRAPH = r"[\x{2600}-\x{27BF}\x{2B50}\x{1F300}-\x{1FAFF}][\x{FE0F}\x{1F3FB}-\x{1F3FF}]?"
EMOJI = rf"[\x{{1F1E6}}-\x{{1F1FF}}]{{2}}|[0-9#*]\x{{FE0F}}?\x{{20E3}}|{_PICTOGRAPH}(?:\x{{200D}}{_PICTOGRAPH})*"

# The second notebook's fixed emoji ranges, as it lists them: emoticons, symbols and pictographs, transport
# and map symbols, flags, supplemental symbols, dingbats, enclosed alphanumerics. The last one spans
# U+24C2 to U+1F251 and so also covers CJK, kana and Hangul.
SYMBOL_RANGES = (
    ("1F600", "1F64F"),
    ("1F300", "1F5FF"),
    ("1F680", "1F6FF"),
    ("1F1E0", "1F1FF"),
    ("1F900", "1F9FF"),
    ("2702", "27B0"),
    ("24C2", "1F251"),
)
SYMBOL_RUN = "[" + "".join(rf"\x{{{lo}}}-\x{{{hi}}}" for lo, hi in SYMBOL_RANGES) + "]+"

# Tokens: words that keep apostrophes, or runs of characters that are neither word nor white space.
TOKEN = rf"[{WORD_CLASS}']+|[^{WORD_CLASS}{SPACE_CLASS}]+"
# Words that keep apostrophes, or one single punctuation character.
TOKEN_SINGLE = rf"[{WORD_CLASS}']+|[^{WORD_CLASS}{SPACE_CLASS}]"
# Words without apostrophes, or runs of punctuation (so contractions split at the apostrophe).
TOKEN_SPLIT = rf"[{WORD_CLASS}]+|[^{WORD_CLASS}{SPACE_CLASS}]+"
WORD = rf"[{WORD_CLASS}]+"
CODE_POINT = r"(?s)."

DIGIT_RUN = r"\p{Nd}+"
STANDALONE_NUMBER = rf"(?<![^{SPACE_CLASS}])\p{{Nd}}+(?![^{SPACE_CLASS}])"

# A sentence ends after terminal marks that white space follows, and at every line feed.
SENTENCE_BREAK = rf"\n|(?<=[.!?\x{{3002}}])(?=[{SPACE_CLASS}])"

# Penn Treebank tokens. A clitic is the part of a contraction that stands as a token of its own.
OPENING_QUOTE = rf"(?<![^{SPACE_CLASS}(\[{{<])\""
_CLITIC = r"n't\b|'(?:s|m|d|ll|re|ve)\b"
# Two words written as one; each half is a token.
_JOINED = r"\b(?:can(?=not\b)|gon(?=na\b)|wan(?=na\b)|got(?=ta\b)|gim(?=me\b)|lem(?=me\b))"
_LAST_PERIOD = rf"\.(?=[\])}}>'{SPACE_CLASS}]*\z)"
_MARK = r"``|''|\.\.\.|--"
# A word runs until white space, a mark, a clitic or the last period; commas and colons stay inside numbers.
_WORD_CHAR = rf"(?:(?<=\d)[,:](?=\d)|(?!{_CLITIC}|{_MARK}|{_LAST_PERIOD})[^{SPACE_CLASS}?!;@#$%&()\[\]{{}}<>,:`])"
TREEBANK = rf"(?i){_MARK}|{_CLITIC}|{_JOINED}|{_WORD_CHAR}+|[^{SPACE_CLASS}]"
# Words, clitics and runs of punctuation, each apart, wherever a sentence ends.
TOKEN_CLITIC = rf"(?i){_CLITIC}|{_JOINED}|(?:(?!{_CLITIC})[{WORD_CLASS}'])+|[^{WORD_CLASS}{SPACE_CLASS}]+"

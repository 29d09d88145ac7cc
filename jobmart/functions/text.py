"""Text matching: keyword patterns, term lists and the search-request rewrite."""

from pyspark.sql import Column, functions as F


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def _one_upper(ch: str) -> str:
    """Unicode's simple upper-case form of a character, which is always one character."""
    return next((form for form in (ch.upper(), ch.title()) if len(form) == 1), ch)


# Characters that `upper` turns into several, such as the German sharp s, and private
# characters that stand in for their simple upper-case forms.
_EXPANDING = "".join(c for c in map(chr, range(1 << 16)) if not 0xD800 <= ord(c) < 0xE000 and len(c.upper()) > 1)
_STAND_INS = "".join(chr(0xE000 + _EXPANDING.find(_one_upper(c))) if _one_upper(c) in _EXPANDING else _one_upper(c) for c in _EXPANDING)


def _ranges(chars: str, gap: int = 16) -> str:
    """A few character ranges that cover `chars`, and may cover others close to them."""
    runs: list[list[str]] = []
    for c in sorted(chars):
        if runs and ord(c) - ord(runs[-1][1]) <= gap:
            runs[-1][1] = c
        else:
            runs.append([c, c])
    return "".join(f"{first}-{last}" for first, last in runs)


# Decides which texts are translated.  A class of single characters tries each in turn on
# every letter of a text, which costs far more than translating a few texts in vain.
_MAY_EXPAND = f"[{_ranges(_EXPANDING)}]"


def simple_upper(x) -> Column:
    """A text column under Unicode's simple upper-case mapping, for comparing texts.

    Spark's `upper` follows the full mapping, which writes a sharp s as two letters.
    The characters that it would expand are replaced first, in texts that may have any.
    """
    text = _c(x)
    return F.upper(F.when(text.rlike(_MAY_EXPAND), F.translate(text, _EXPANDING, _STAND_INS)).otherwise(text))


def matches_like(text, keyword: str) -> Column:
    """Case-insensitive test for the LIKE pattern '%' + keyword + '%'.

    In the keyword, `%` matches any run of characters, `_` exactly one and a
    backslash makes the next character literal (a trailing backslash is itself
    literal).
    """
    pattern, i = "%", 0
    while i < len(keyword):
        ch = keyword[i]
        if ch == "\\":
            i += 1
            ch = keyword[i] if i < len(keyword) else ch
            pattern += "\\" + ch if ch in "%_\\" else ch
        else:
            pattern += ch
        i += 1
    return F.call_function("like", simple_upper(text), simple_upper(F.lit(pattern + "%")))


def split_terms(terms: str) -> list[str]:
    """Comma-separated search terms: split, strip white space, drop empties and repeats."""
    seen, out = set(), []
    for part in (terms or "").split(","):
        t = part.strip()
        if t and t not in seen:
            seen.add(t)
            out.append(t)
    return out


def terms_to_or_query(x) -> Column:
    """The search service's OR syntax: every comma becomes ' OR', nothing else changes."""
    return F.replace(_c(x), F.lit(","), F.lit(" OR"))


def contains_ci(text, term) -> Column:
    """Case-insensitive literal substring test (no wildcards)."""
    return F.contains(simple_upper(text), simple_upper(term))

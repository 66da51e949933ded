"""Plain-Python search over every (query, row) pair, used only to check the Spark joins."""

from __future__ import annotations

import re

import regex

WORD = regex.compile(r"[\p{L}\p{Nd}]+")


def fold(s: str) -> str:
    out = []
    for c in s:
        if c == "Σ":
            out.append("σ")
        elif c == "İ":
            out.append("i")
        else:
            low = c.lower()
            out.append(low if len(low) == 1 else c)
    return "".join(out)


def blank(s) -> bool:
    return s is None or s.strip() == "" or all(c.isspace() for c in s)


def like_regex(q: str) -> str:
    out, i = [], 0
    while i < len(q):
        c = q[i]
        if c == "\\":
            if i + 1 < len(q):
                out.append(re.escape(q[i + 1]))
                i += 2
                continue
            out.append(re.escape("\\"))
        elif c == "%":
            out.append(".*")
        elif c == "_":
            out.append(".")
        else:
            out.append(re.escape(c))
        i += 1
    return "".join(out)


def trigrams(s: str) -> set:
    grams = set()
    for w in WORD.findall(fold(s or "")):
        p = "  " + w + " "
        grams.update(p[i:i + 3] for i in range(len(p) - 2))
    return grams


def similarity(a: set, b: set) -> float:
    u = len(a | b)
    return len(a & b) / u if u else 0.0


def matches(rows, queries, key="isbn"):
    """rows: dicts with key, title, authors. Returns {(q, key): (is_prefix, similarity)} plus
    the three separate match sets."""
    prepared = [(r[key], fold(r["title"]), [fold(a) for a in (r["authors"] or [])], trigrams(r["title"]))
                for r in rows]
    prefix, authors, fuzzy, all_pairs = {}, set(), {}, {}
    for q in queries:
        rx = like_regex(fold(q))
        pre = re.compile(rx + ".*", re.S)
        after = re.compile(".* " + rx + ".*", re.S)
        anywhere = re.compile(".*" + rx + ".*", re.S)
        qt = trigrams(q)
        for k, lt, las, tt in prepared:
            is_pre = pre.fullmatch(lt) is not None
            hit = False
            if is_pre or after.fullmatch(lt):
                prefix[(q, k)] = is_pre
                hit = True
            if any(anywhere.fullmatch(a) for a in las):
                authors.add((q, k))
                hit = True
            sh = len(qt & tt)
            un = len(qt | tt)
            if un and 10 * sh >= 3 * un:
                fuzzy[(q, k)] = sh / un
                hit = True
            if hit:
                all_pairs[(q, k)] = (is_pre, similarity(qt, tt))
    return prefix, authors, fuzzy, all_pairs

"""Plain, slow versions of what the corpus queries return, one text or one small table at a time."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import Counter

LOWER = {c: c + 32 for c in range(65, 91)}
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TOKEN = re.compile(r"[^\x20\x09-\x0D]+")


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def words(text):
    return WORD.findall((text or "").translate(LOWER))


def phrases(text):
    w, found = words(text), []
    for phrase, label in {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}.items():
        p = phrase.split()
        found += [(i, label) for i in range(len(w)) if w[i:i + len(p)] == p]
    starts = [i for i, _ in found]
    return len(w), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def quality(text):
    w = TOKEN.findall(text or "")
    lines = [x for x in (text or "").split("\n") if TOKEN.search(x)]
    grams = [tuple(w[i:i + 3]) for i in range(len(w) - 2)]
    n = Counter(grams)
    repeated = {i + k for i, g in enumerate(grams) if n[g] > 1 for k in range(3)}
    failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
    return (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated), failed)


def _luhn(digits):
    total = 0
    for i, d in enumerate(map(int, reversed(digits))):
        total += d if i % 2 == 0 else sum(divmod(2 * d, 10))
    return total % 10 == 0


def _spans(text, rules):
    found = [(m.start(), k, name, m.end()) for k, (name, pattern, good) in enumerate(rules) for m in re.finditer(pattern, text or "") if good(m)]
    found.sort()
    counts = Counter(name for _, _, name, _ in found)
    return tuple(counts[r[0]] for r in rules), sha(",".join(f"{n}:{a}:{b}" for a, _, n, b in found))


def personal(text):
    digits = lambda m: re.sub("[^0-9]", "", m[0])
    return _spans(text, [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 12 <= len(digits(m)) <= 19 and _luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15)])


def secrets(text):
    return _spans(text, [
        ("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", lambda m: len(m[2]) >= 8),
        ("access", r"AKIA[A-Z0-9]+", lambda m: len(m[0]) >= 16), ("hex", r"[0-9a-f]+", lambda m: len(m[0]) >= 32)])


def contaminated(docs, items):
    """``{doc_id: (n_words, n_hit, n_items, digest)}``"""
    grams = {}
    for item_id, text in items:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            grams.setdefault(tuple(w[i:i + 10]), set()).add(str(item_id))
    sizes, out = {len(g) for g in grams}, {}
    for doc_id, text in docs:
        w, hit, found = words(text), set(), set()
        for n in sizes:
            for i in range(len(w) - n + 1):
                if (g := tuple(w[i:i + n])) in grams:
                    hit.update(range(i, i + n))
                    found |= grams[g]
        out[doc_id] = (len(w), len(hit), len(found), sha(",".join(sorted(found))))
    return out


def near_duplicates(docs):
    """``{doc_id: (n_shingles, component)}``"""
    sets = {}
    for doc_id, text in docs:
        w = TOKEN.findall((text or "").translate(LOWER))
        sets[doc_id] = {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()
    up = {d: d for d in sets}

    def top(d):
        while up[d] != d:
            d = up[d]
        return d

    owners = {}
    for d, s in sets.items():
        for g in s:
            owners.setdefault(g, []).append(d)
    shared = Counter((a, b) for o in owners.values() for i, a in enumerate(o) for b in o[i + 1:])
    for (a, b), n in shared.items():
        if 100 * n >= 75 * (len(sets[a]) + len(sets[b]) - n):
            a, b = sorted((top(a), top(b)))
            up[b] = a
    return {d: (len(s), top(d)) for d, s in sets.items()}


def archived(pages):
    first = {}
    for page_id, html in sorted(pages):
        first.setdefault(html or "", page_id)
    out = {}
    for page_id, html in pages:
        data, f = (html or "").encode(), first[html or ""]
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        out[page_id] = (len(data), digest, "response" if f == page_id else "revisit", None if f == page_id else f)
    return out


def deduplicated(docs, n=50):
    """``{doc_id: (n_bytes, n_removed, n_spans, digest)}``"""
    first = {}
    for doc_id, text in sorted(docs):
        b = (text or "").encode()
        for i in range(len(b) - n + 1):
            first.setdefault(b[i:i + n], doc_id)
    out = {}
    for doc_id, text in docs:
        b = (text or "").encode()
        gone = bytearray(len(b))
        for i in range(len(b) - n + 1):
            if first[b[i:i + n]] < doc_id:
                gone[i:i + n] = b"\x01" * n
        kept = bytes(x for x, g in zip(b, gone) if not g)
        out[doc_id] = (len(b), sum(gone), len(re.findall(b"\x01+", gone)), hashlib.sha256(kept).hexdigest())
    return out

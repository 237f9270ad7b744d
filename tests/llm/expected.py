"""Plain Python restatements of the corpus operators, for small inputs."""

from __future__ import annotations

import base64
import hashlib
import math
import re
import zlib
from collections import defaultdict

import numpy as np

RULES = [("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
         ("com", "/fr/", "allow"), ("com", "/de/", "block")]


def judged_url(url, rules=RULES):
    """Host, path, rule and verdict."""
    host = path = ""
    if url is not None and "://" in url:
        host, path = re.fullmatch(r"(?s)([^/?#]*)([^?#]*).*", url.split("://", 1)[1]).groups()
        host = "".join(c.lower() if "A" <= c <= "Z" else c for c in host)
    fits = [(len(h + p), v, h + p) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
    length, verdict, rule = max(fits, default=(0, "allow", None))
    return host, path, rule, verdict


SECRETS = [
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 0, 20),
    ("hex", r"[0-9a-f]+", 0, 0, 24),
    ("github", r"gh[oprsu]_[A-Za-z0-9]+", 0, 0, 40),
    ("slack", r"xox[abeprs]-[A-Za-z0-9-]+", 0, 0, 15),
    ("google", r"AIza[A-Za-z0-9_-]{35}", 0, 0, 39),
    ("stripe", r"[rs]k_live_[A-Za-z0-9]+", 0, 0, 24),
    ("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 0, 30),
    ("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*PRIVATE KEY-----)?", re.A, 0, 27),
]


def secret_spans(text):
    found = []
    for rank, (kind, pattern, flags, group, least) in enumerate(SECRETS):
        found += [(m.start(), rank, kind, m.end()) for m in re.finditer(pattern, text or "", flags) if len(m[group]) >= least]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def normal_words(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)


class Benchmark:
    def __init__(self, items):
        self.windows = defaultdict(set)
        for item_id, text in items:
            words = normal_words(text)
            for at in range(max(1, len(words) - 12) if words else 0):
                self.windows[tuple(words[at : at + 13])].add(item_id)
        self.lengths = {len(w) for w in self.windows}

    def hits(self, text):
        """Number of words, of hit words, and the found items."""
        words = normal_words(text)
        hit, items = set(), set()
        for n in self.lengths:
            for at in range(len(words) - n + 1):
                if owners := self.windows.get(tuple(words[at : at + n])):
                    hit.update(range(at, at + n))
                    items |= owners
        return len(words), len(hit), items - {None}


def fingerprint(text):
    import xxhash

    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(fingerprints, distance=2):
    """The smallest id reachable from each of (id, fingerprint) over near fingerprints."""
    ids, values = [i for i, _ in fingerprints], np.array([f for _, f in fingerprints], np.uint64)
    low = np.array(ids)
    near = [np.flatnonzero(np.bitwise_count(values ^ v) <= distance) for v in values]
    while True:
        new = np.array([low[n].min() for n in near])
        if (new == low).all():
            return dict(zip(ids, low.tolist(), strict=True))
        low = new


def token_ids(tokenizer, text):
    return [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]


def crc(ids):
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def nearest(vectors, is_query, k, scale):
    """(query, rank, id, score) rows of the best inner products."""
    sound = {i: [math.floor(scale * float(x)) for x in v] for i, v in vectors
             if v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for q in filter(is_query, sound):
        scores = sorted((-sum(a * b for a, b in zip(sound[q], v, strict=False)), i) for i, v in sound.items() if i != q)
        out += [(q, rank + 1, i, -s) for rank, (s, i) in enumerate(scores[:k])]
    return sorted(out)


def archived(pages):
    """(id, bytes, digest, type, refers to) of pages (id, html)."""
    last = {}
    for page_id, html in pages:
        last[html or ""] = max(page_id, last.get(html or "", page_id))
    rows = []
    for page_id, html in pages:
        payload, kept = (html or "").encode(), last[html or ""]
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        rows.append((page_id, len(payload), digest, "response" if kept == page_id else "revisit", None if kept == page_id else kept))
    return sorted(rows)


def hard_negatives(vectors, is_anchor, scale, positives=5, negatives=3, window=(50, 95)):
    """(anchor, positive, rank, negative, positive's score, negative's score) of rows (id, label, vector)."""
    sound = {i: (label, [math.floor(scale * float(x)) for x in v]) for i, label, v in vectors
             if label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = []
    for a in filter(is_anchor, sound):
        scores = sorted((-sum(x * y for x, y in zip(sound[a][1], v, strict=False)), i, label) for i, (label, v) in sound.items() if i != a)
        for s, p, _ in [x for x in scores if x[2] == sound[a][0]][:positives]:
            fit = [(n, t) for t, n, label in scores if label != sound[a][0] and -window[0] * s <= -100 * t <= -window[1] * s]
            out += [(a, p, rank + 1, n, -s, -t) for rank, (n, t) in enumerate(fit[:negatives])]
    return sorted(out)


PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}


def license_phrases(text):
    """Number of words, and (first word, label) of all places of a phrase."""
    words = normal_words(text)
    wanted = [(phrase.split(), label) for phrase, label in PHRASES.items()]
    return len(words), sorted((i, label) for p, label in wanted for i in range(len(words)) if words[i : i + len(p)] == p)

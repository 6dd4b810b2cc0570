"""Plain Python versions of the text operators, written for clarity, to compare results with."""

import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np

WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASSIGN = re.compile(r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""")


def secrets(text):
    """Counts of assignments, access keys and hexadecimal strings, and the hash of their places."""
    text = text or ""
    found = [[(m.start(), m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6],
             [m.span() for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20],
             [m.span() for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]]
    places = sorted((a, k, b) for k, spans in enumerate(found) for a, b in spans)
    listed = [f"{('assign', 'access', 'hex')[k]}:{a}:{b}" for a, k, b in places]
    return (*map(len, found), hashlib.sha256(",".join(listed).encode()).hexdigest()), listed


def measures(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    often = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)), len(repeated))


def shingle_set(text, n):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + n]) for i in range(len(words) - n + 1)} if len(words) >= n else {tuple(words)} - {()}


def groups(ids, links):
    """Smallest id that each id reaches."""
    up = {i: i for i in ids}

    def root(x):
        while up[x] != x:
            x = up[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        up[max(a, b)] = min(a, b)
    return {i: root(i) for i in ids}


def near_duplicates(docs, n, percent):
    """Every pair of documents that shares a shingle, compared in full."""
    sets = {i: shingle_set(t, n) for i, t in docs}
    holders = defaultdict(list)
    for i, s in sets.items():
        for x in s:
            holders[x].append(i)
    common = Counter(p for h in holders.values() if len(h) > 1 for p in combinations(sorted(h), 2))
    links = [(a, b) for (a, b), c in common.items() if 100 * c >= percent * (len(sets[a]) + len(sets[b]) - c)]
    found = groups(sets, links)
    return {i: (len(s), found[i]) for i, s in sets.items()}


def similar_vectors(rows, cosine):
    """Links and group of every vector: all pairs of equal labels."""
    good = {i: np.asarray(v, float) for i, v, k in rows
            if v is not None and k is not None and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    label, links = {i: k for i, _, k in rows}, []
    for a, b in combinations(good, 2):
        x, y = good[a], good[b]
        if label[a] == label[b] and len(x) == len(y) and x @ y / (np.sqrt(x @ x) * np.sqrt(y @ y)) >= cosine:
            links.append((a, b))
    found, degree = groups([i for i, _, _ in rows], links), Counter(i for p in links for i in p)
    return {i: (degree[i], found[i]) for i, _, _ in rows}


def checksum(ids):
    return zlib.crc32(np.asarray(ids, "<u4").tobytes())

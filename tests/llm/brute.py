"""Plain computations of what the corpus operators return, for small inputs: rows are (id, text)."""

from __future__ import annotations

import hashlib
import re
from collections import Counter

SPACE = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def benchmark_overlap(docs, items, size=10):
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for item, text in items:
        words = word.findall(lower(text))
        for i in range(max(len(words) - size, 0) + 1 if words else 0):
            windows.setdefault(tuple(words[i : i + size]), set()).add(item)
    out = []
    for doc, text in docs:
        words, hit, found = word.findall(lower(text)), set(), set()
        for length in {len(w) for w in windows}:
            for i in range(len(words) - length + 1):
                if own := windows.get(tuple(words[i : i + length])):
                    hit.update(range(i, i + length))
                    found |= own
        names = sorted(str(i) for i in found if i is not None)
        out.append((doc, len(words), len(hit), len(names), sha256(",".join(names)), bool(hit)))
    return out


def text_counts(text):
    words = SPACE.findall(text or "")
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times, repeated = Counter(windows), set()
    for i, w in enumerate(windows):
        if times[w] > 1:
            repeated.update((i, i + 1, i + 2))
    lines = [x for x in (text or "").split("\n") if SPACE.search(x)]
    return len(words), sum(map(len, words)), sum((text or "").count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated)


def shingle_sets(docs, size):
    sets = []
    for _, text in docs:
        words = SPACE.findall(lower(text))
        n = min(size, len(words))
        sets.append({tuple(words[i : i + n]) for i in range(len(words) - n + 1)} if words else set())
    return sets


def duplicate_groups(docs, size=4, percent=80):
    sets, parent = shingle_sets(docs, size), {doc: doc for doc, _ in docs}

    def root(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for i, (a, _) in enumerate(docs):
        for j in range(i):
            if sets[i] and sets[j] and min(len(sets[i]), len(sets[j])) * 100 >= percent * max(len(sets[i]), len(sets[j])):
                both = len(sets[i] & sets[j])
                if 100 * both >= percent * (len(sets[i]) + len(sets[j]) - both):
                    x, y = sorted((root(a), root(docs[j][0])))
                    parent[y] = x
    return [(doc, len(s), root(doc), root(doc) == doc) for (doc, _), s in zip(docs, sets)]


def secrets(text):
    rules = [
        ("assign", r"""(?:[Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    found = [(m.start(), k, kind, m.end()) for k, (kind, p, g, least) in enumerate(rules) for m in re.finditer(p, text or "") if len(m[g]) >= least]
    return ",".join(f"{kind}:{a}:{b}" for a, _, kind, b in sorted(found))


def passages_removed(docs, size=20):
    seen, out = set(), {}
    for doc, text in sorted(docs):
        words, gone = SPACE.findall(text or ""), set()
        for i in range(len(words) - size + 1):
            own = tuple(words[i : i + size])
            if own in seen:
                gone.update(range(i, i + size))
            seen.add(own)
        out[doc] = (doc, len(words), len(gone), " ".join(w for i, w in enumerate(words) if i not in gone))
    return [out[doc] for doc, _ in docs]

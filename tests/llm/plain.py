"""Plain Python versions of the operators' definitions, and odd rows to run both on."""

import hashlib
import re
import zlib
from collections import Counter
from math import log10

import xxhash

# All texts are made up for the tests; card numbers and addresses are invalid outside them.
ODD_TEXTS = [
    None, "", " \t\n", "a", "A b", "Straße 5 près d'ici !", "x" * 5000, "ab " * 3000, "1" * 3000,
    "one two three four five six seven eight nine ten", "one two three four five six seven eight nine ten",
    "line one\nline one\n\n\nline  two\nline one", "** ## $$ %% && || << >>",
    "mail jo.doe@mail.example.org,x@y.z_q@w.co or a@b or @c.d", "4111 1111 1111 1111 and 4111-1111-1111-1112",
    "call +44 (20) 7946-0958 or +1. now", "at 10.0.0.1 and 300.1.1.1 and 1.2.3.4.5.6.7.8", " \x1c\x85 é́ 😀😀 \r\n\r\n  x",
    "DE89 3704 0044 0532 0130 00", "phone: 555 123 4567", "a b c d e a b c d e a b c d e f g h i j k l",
]


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate({c: c + 32 for c in range(65, 91)})


def fold(doc_id, n=5):
    return zlib.crc32(str(doc_id).encode()) % n


def sha(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def luhn(digits):
    return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def pii(text):
    """Count of each basic kind and the digest of their spans."""
    kinds = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(d := re.sub(r"\D", "", m)) <= 19 and luhn(d)),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(re.sub(r"\D", "", m)) <= 15),
    }
    found = [(m.start(), i, f"{kind}:{m.start()}:{m.end()}") for i, (kind, (pattern, ok)) in enumerate(kinds.items())
             for m in re.finditer(pattern, text or "") if ok(m[0])]
    return [sum(f[1] == i for f in found) for i in range(4)] + [sha(",".join(f[2] for f in sorted(found)))]


def fingerprint(text):
    w = words(lower(text))
    shingles = [" ".join(w[i:i + 4]) for i in range(max(1, len(w) - 3))] if w else []
    h = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(x >> b & 1 for x in h) > len(h))


def components(prints, bits=4):
    """Smallest id reachable from each id, for ``{id: fingerprint}``."""
    label = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if label[b] < label[a] and (prints[a] ^ prints[b]).bit_count() <= bits:
                    label[a], changed = label[b], True
    return label


def quality(text):
    w = words(text)
    windows = [tuple(w[i:i + 5]) for i in range(len(w) - 4)]
    often = {k for k, n in Counter(windows).items() if n > 1}
    covered = {i + k for i, x in enumerate(windows) if x in often for k in range(5)}
    lines = [line for line in (text or "").split("\n") if words(line)]
    failed = len(w) < 10 or 100 * len(covered) > 20 * len(w)
    return [len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)),
            len(covered), failed]


def unigram_scores(rows):
    """(n_tokens, n_known, train_tokens, base_score) for each of ``[(doc_id, text)]``."""
    tokens = {i: words(lower(t)) + [None] for i, t in rows}
    c = Counter(w for i, ws in tokens.items() if fold(i) != 1 for w in ws)
    n, v = sum(c.values()), len(c)
    return {i: (len(ws), sum(c[w] > 0 for w in ws), n, sum(log10((c[w] + .5) / (n + .5 * (v + 1))) for w in ws))
            for i, ws in tokens.items()}

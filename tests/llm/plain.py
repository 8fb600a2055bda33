"""Plain Python readings of the corpus operators' results, to compare with."""
import collections
import hashlib
import re

SPACE = "\x20\x09-\x0D"
UPPER = {c: c + 32 for c in range(65, 91)}


def repeated_words(text, width=8):
    words = re.findall(f"[^{SPACE}]+", text or "")
    places = collections.defaultdict(list)
    for i in range(len(words) - width + 1):
        places[tuple(words[i:i + width])].append(i)
    return len({i + k for at in places.values() if len(at) > 1 for i in at for k in range(width)})


def components(rows, width, percent):
    """doc_id -> smallest id reachable, from comparing every pair."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(f"[^{SPACE}]+", (text or "").translate(UPPER))
        n = min(width, len(words)) or 1
        sets[doc_id] = {tuple(words[i:i + n]) for i in range(len(words) - n + 1)}
    group = {d: d for d in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and
             100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def kept_lines(rows, least=10):
    """doc_id -> lines that stay."""
    key = lambda line: line.strip(" \t\n\x0b\x0c\r").translate(UPPER)
    owner = {}
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            owner[key(line)] = min(owner.get(key(line), doc_id), doc_id)
    return {d: [x for x in (t or "").split("\n") if len(key(x)) < least or owner[key(x)] == d] for d, t in rows}


def hit_words(text, items, width=13):
    """(words, words inside a window of an item, items with one)."""
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").translate(UPPER))
    words, hit, found = split(text), set(), set()
    for item_id, item in items:
        wanted = split(item)
        n = min(width, len(wanted))
        windows = {tuple(wanted[i:i + n]) for i in range(len(wanted) - n + 1)} if n else set()
        for i in range(len(words) - n + 1):
            if n and tuple(words[i:i + n]) in windows:
                hit.update(range(i, i + n))
                found.add(str(item_id))
    return len(words), len(hit), sorted(found)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()

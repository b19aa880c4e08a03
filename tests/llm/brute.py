"""Plain Python versions of the corpus operations, for small inputs."""

import collections
import re

BLANKS = " \t\n\x0b\x0c\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def lower(text):
    return text.translate({c: c + 32 for c in range(65, 91)})


def kept_lines(texts, min_chars, min_docs):
    holders = collections.defaultdict(set)
    key = lambda line: lower(line.strip(BLANKS))
    for i, text in texts.items():
        for line in text.split("\n"):
            holders[key(line)].add(i)
    drop = lambda i, line: len(key(line)) >= min_chars and len(holders[key(line)]) >= min_docs and max(holders[key(line)]) != i
    return {i: "\n".join(line for line in t.split("\n") if not drop(i, line)) for i, t in texts.items()}


def without_repeats(texts, length):
    data = {i: t.encode() for i, t in texts.items()}
    seen = collections.Counter(b[j:j + length] for b in data.values() for j in range(len(b) - length + 1))
    out = {}
    for i, b in data.items():
        gone = set()
        for j in range(len(b) - length + 1):
            if seen[b[j:j + length]] > 1:
                gone.update(range(j, j + length))
        out[i] = bytes(c for j, c in enumerate(b) if j not in gone)
    return out


def groups(texts, n, percent):
    sets = {}
    for i, text in texts.items():
        words = WORD.findall(lower(text))
        sets[i] = {tuple(words[j:j + n]) for j in range(max(len(words) - n + 1, 1))} if words else set()
    root = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    return {i: (len(sets[i]), root[i]) for i in texts}


def repeat_words(text):
    words = WORD.findall(text)
    triples = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    counts = collections.Counter(triples)
    return len({j for i, t in enumerate(triples) if counts[t] > 1 for j in (i, i + 1, i + 2)})


def ascii_words(text):
    """Runs of letters, digits and non-ASCII characters, A-Z in lower case."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

"""Plain-Python reference implementations used to check the Spark operators."""

from __future__ import annotations

import math
from collections import Counter

import regex

RUNS = regex.compile(r"\p{Han}+|[\p{L}\p{M}\p{N}--\p{Han}]+", flags=regex.V1)


def runs(text: str) -> list[str]:
    return RUNS.findall(text or "")


def is_han(run: str) -> bool:
    return bool(regex.match(r"\p{Han}", run))


def lexicon_costs(lexicon: dict[str, int]):
    total = sum(lexicon.values())
    costs = {w: int(math.floor(1e6 * math.log(f / total) + 0.5)) for w, f in lexicon.items()}
    unknown = int(math.floor(1e6 * math.log(1 / total) + 0.5))
    return costs, unknown, max((len(w) for w in lexicon), default=1)


def best_cut(run: str, costs: dict, unknown: int, longest: int) -> list[str]:
    """Highest-scoring cut; ties go to the longer first piece, then likewise onward."""
    n = len(run)
    score = [0] * (n + 1)
    step = [0] * (n + 1)
    for i in range(n - 1, -1, -1):
        best = None
        for size in range(1, min(longest, n - i) + 1):
            c = costs.get(run[i:i + size])
            if c is None:
                if size > 1:
                    continue
                c = unknown
            s = c + score[i + size]
            if best is None or s > best[0] or (s == best[0] and size > best[1]):
                best = (s, size)
        score[i], step[i] = best
    out, i = [], 0
    while i < n:
        out.append(run[i:i + step[i]])
        i += step[i]
    return out


def all_words(run: str, lexicon: dict, longest: int) -> list[str]:
    spans = []
    for i in range(len(run)):
        for size in range(2, min(longest, len(run) - i) + 1):
            if run[i:i + size] in lexicon:
                spans.append((i, size))
    covered = {p for i, s in spans for p in range(i, i + s)}
    spans += [(p, 1) for p in range(len(run)) if p not in covered]
    return [run[i:i + s] for i, s in sorted(spans)]


_COSTS: dict = {}


def segment(text: str, lexicon: dict, mode: str = "best") -> list[str]:
    if id(lexicon) not in _COSTS:
        _COSTS[id(lexicon)] = (lexicon, lexicon_costs(lexicon))
    costs, unknown, longest = _COSTS[id(lexicon)][1]
    out = []
    for r in runs(text):
        if not is_han(r):
            out.append(r)
        elif mode == "best":
            out.extend(best_cut(r, costs, unknown, longest))
        else:
            out.extend(all_words(r, lexicon, longest))
    return out


def clean_tokens(text: str | None, lexicon: dict, stop: set, mode: str = "best") -> list[str]:
    out = []
    for line in (text or "").split("\n"):
        for tok in segment(line.replace("　", ""), lexicon, mode):
            if tok in stop or all(ch.isdigit() for ch in tok):
                continue
            out.append(tok)
    return out


def tfidf(docs: dict[str, list[str]], min_df: int = 5):
    """Vocabulary ``{token: (token_id, df, idf)}`` and weights ``{(doc, token): w}``."""
    n = len(docs)
    df = Counter(t for toks in docs.values() for t in set(toks))
    kept = sorted(t for t, c in df.items() if c >= min_df)
    vocab = {t: (i, df[t], math.log2(n / df[t])) for i, t in enumerate(kept)}
    weights = {}
    for d, toks in docs.items():
        raw = {t: c * vocab[t][2] for t, c in Counter(toks).items() if t in vocab}
        raw = {t: w for t, w in raw.items() if w != 0}
        norm = math.sqrt(sum(w * w for w in raw.values()))
        for t, w in raw.items():
            weights[(d, t)] = w / norm
    return vocab, weights

"""Plain Python statements of what the operators return, for small inputs."""

import re

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingles(text: str | None, n: int = 5) -> set[tuple[str, ...]]:
    words = WORD.findall((text or "").translate(LOWER))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def similar_components(texts: dict[int, str | None], percent: int = 80) -> dict[int, tuple[int, int]]:
    """Size of each set and smallest id reachable over links, from all pairs."""
    sets = {d: shingles(t) for d, t in texts.items()}
    holders: dict[tuple, list[int]] = {}
    for d, s in sets.items():
        for x in s:
            holders.setdefault(x, []).append(d)
    root = {d: d for d in texts}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for d, s in sets.items():
        shared: dict[int, int] = {}
        for x in s:
            for e in holders[x]:
                shared[e] = shared.get(e, 0) + 1
        for e, n in shared.items():
            if 100 * n >= percent * (len(s) + len(sets[e]) - n):
                a, b = sorted((find(d), find(e)))
                root[b] = a
    return {d: (len(s), find(d)) for d, s in sets.items()}


def alignment(text: str, item: str) -> float:
    """Best local alignment of two texts' words, as a share of the item's with itself."""
    a, b = (WORD.findall(t.translate(LOWER)) for t in (text, item))
    row, best = [0] * (len(b) + 1), 0
    for x in a:
        last, row = row, [0]
        for j, y in enumerate(b):
            row.append(max(0, last[j + 1] - 1, row[j] - 1, last[j] + (2 if x == y else -1)))
        best = max(best, *row)
    return best / (2 * len(b))

"""Weighing labelers that vote or abstain, by expectation-maximisation over their vote patterns."""

from __future__ import annotations

import math
from collections.abc import Mapping

#: Votes expected before any is seen, as (good, bad, abstaining) counts, of good and of bad items.
PRIOR = {True: (20.0, 1.0, 1.0), False: (2.0, 2.0, 1.0)}


def weigh(patterns: Mapping[str, int], prior: Mapping[bool, tuple] = PRIOR, rounds: int = 100) -> dict[str, float]:
    """Probability that each pattern of votes comes from a good item.

    A pattern has one character a labeler: g for good, b for bad, - for none; its
    value is how many items have it. With k labelers there are at most ``3 ** k``
    patterns, whatever the number of items. How often each labeler is right follows
    from how they agree.
    """
    total = sum(patterns.values())
    good = {p: (1 + p.count("g")) / (2 + p.count("g") + 4 * p.count("b")) for p in patterns}
    for _ in range(rounds):
        share = (sum(n * good[p] for p, n in patterns.items()) + 4) / (total + 5)
        chance = {}
        for kind, expected in prior.items():
            for labeler in range(len(next(iter(patterns), ""))):
                seen = dict(zip("gb-", expected))
                for p, n in patterns.items():
                    seen[p[labeler]] += n * (good[p] if kind else 1 - good[p])
                chance |= {(kind, labeler, vote): n / sum(seen.values()) for vote, n in seen.items()}
        now = {}
        for p in patterns:
            odds = math.log(share / (1 - share))
            odds += sum(math.log(chance[True, i, v] / chance[False, i, v]) for i, v in enumerate(p))
            now[p] = 1 / (1 + math.exp(-max(-700.0, min(700.0, odds))))
        moved = max((abs(now[p] - good[p]) for p in now), default=0)
        good = now
        if moved < 1e-9:
            break
    return good

"""The language model's code lengths against a coder that walks the contexts byte by byte."""

import math
from collections import Counter

import numpy as np
import pytest

from shoplens.llm.language import ORDER, LanguageModel


def _counts(text: bytes) -> Counter:
    """How often each byte followed each context of up to ORDER bytes."""
    padded = b"\n" * ORDER + text.lower()
    return Counter(
        (padded[i - order : i], padded[i]) for i in range(ORDER, len(padded)) for order in range(ORDER + 1)
    )


def _plain_bits(seen: Counter, text: bytes) -> float:
    """PPM with method C and full exclusion: the bits that each byte costs, summed."""
    follow: dict[bytes, dict[int, int]] = {}
    for (context, byte), n in seen.items():
        follow.setdefault(context, {})[byte] = n
    padded, bits = b"\n" * ORDER + text.lower(), 0.0
    for i in range(ORDER, len(padded)):
        excluded: set[int] = set()
        for order in range(ORDER, -1, -1):
            found = follow.get(padded[i - order : i], {})
            left = {b: n for b, n in found.items() if b not in excluded}
            total = sum(left.values()) + len(left)
            if padded[i] in left:
                bits += math.log2(total / left[padded[i]])
                break
            if left:
                bits += math.log2(total / len(left))
            excluded = set(found)
        else:
            bits += math.log2(256 - len(follow[b""]))
    return bits


@pytest.mark.parametrize("table_contexts", [1, 50, 100_000])
def test_code_lengths_equal_a_walk_through_the_contexts(table_contexts):
    rng = np.random.default_rng(11)
    # Made-up languages: random letters, some much more frequent than others, and two-byte characters.
    letters = {"a": "abcdefgh  é", "b": "efghijkl  ß\n"}
    texts = {x: "".join(rng.choice(list(s), 3000, p=_falling(len(s)))).encode() for x, s in letters.items()}
    seen = {x: _counts(t) for x, t in texts.items()}
    grams = [(x, int.from_bytes(c + bytes([b])), n) for x in seen for (c, b), n in seen[x].items() if len(c) == ORDER]
    lang, gram, n = (np.array(column) for column in zip(*grams, strict=True))
    model = LanguageModel.fit(lang, gram, n, table_contexts)
    asked = [b"", b"abc", "Hé fjl zzz \U0001f600".encode(), texts["a"][:400], texts["b"][-300:], None]
    got = model.code_lengths(asked)
    for text, bits in zip(asked, got, strict=True):
        assert bits == pytest.approx([_plain_bits(seen[x], text or b"") for x in "ab"], abs=0.001 * len(text or b"") + 1e-9)


def _falling(n: int) -> np.ndarray:
    weights = 1 / np.arange(1, n + 1)
    return weights / weights.sum()


def test_rare_contexts_keep_their_prices():
    rng = np.random.default_rng(3)
    gram = np.unique(rng.integers(97, 123, (200_000, 4)) @ np.array([1 << 24, 1 << 16, 1 << 8, 1]))
    # More than 17,000 contexts of three letters, of which the table holds a few or all.
    lang, n = np.array(["a", "b"])[rng.integers(0, 2, len(gram))], rng.integers(1, 50, len(gram))
    text = [bytes(rng.integers(97, 123, 5000, dtype=np.uint8))]
    few, all_ = (LanguageModel.fit(lang, gram, n, size).code_lengths(text) for size in (100, 100_000))
    assert few.tolist() == all_.tolist()

"""The column-wise transform against sorting all suffixes; the strings are made up."""

import os
import random

import numpy as np

from scoreline.llm import collection_bwt


def test_transform_and_common_prefixes_match_sorted_suffixes():
    rng = random.Random(2)
    for letters in ("a", "ab", "abcd") * 30:
        strings = ["".join(rng.choice(letters) for _ in range(rng.randint(1, 12))) for _ in range(rng.randint(1, 9))]
        end = np.cumsum([len(s) for s in strings])
        start = np.append(0, end[:-1])
        data = np.frombuffer("".join(strings).encode(), np.uint8)
        before, common = collection_bwt.build(data, start, end, 5)
        place = collection_bwt.places(before, len(strings), max(map(len, strings)))
        suffix, symbol = {}, {}
        for s, where in zip(strings, place, strict=True):
            for n in range(len(s) + 1):
                suffix[where[n]] = s[len(s) - n:]
                symbol[where[n]] = ord(s[-n - 1]) if n < len(s) else collection_bwt.NONE_BEFORE
            assert all(where[len(s) + 1:] == -1)
        listed = [suffix[k] for k in range(len(before))]
        assert listed == sorted(listed)
        assert [symbol[k] for k in range(len(before))] == before.tolist()
        assert common[1:].tolist() == [min(5, len(os.path.commonprefix(p))) for p in zip(listed, listed[1:], strict=False)]

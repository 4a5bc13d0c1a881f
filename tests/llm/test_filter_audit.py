"""The filter audit against applying the filters one after the other; all texts are made up for the test."""

import itertools
import re
from collections import Counter

from scoreline.llm import filter_audit


def test_every_order_equals_filtering_step_by_step(spark):
    long = " ".join(f"word{k}" for k in range(60))
    texts = [long, long, "few words", None, "", "NO $ " * 30, "same " * 80, long.upper(), long + " #", long, "few words", long * 50]
    docs = [(k if k != 4 else None, t, "web" if k % 3 else None if k % 2 else "", "x") for k, t in enumerate(texts)] + [(0, long, "web", "x")]
    labels = [(0, 1, 0), (0, 0, 1), (1, 1, None), (2, None, 1), (9, 1, 1), (None, 1, 1), (77, 1, 1)]
    frame = spark.createDataFrame(docs, "doc_id long, text string, source string, mask string")
    marks = spark.createDataFrame(labels, "doc_id long, quality int, toxic int")

    rows, seen = [], set()
    for doc_id, text, source, _ in sorted(docs, key=lambda r: (r[0] is None, r[0])):
        text = text or ""
        words = re.findall("[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "D": bool(re.search("[#$%&*|]", text)),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text), "E": text in seen}
        seen.add(text)
        mine = [m for m in labels if m[0] == doc_id and doc_id is not None]
        rows.append((source or "", fails, any(m[1] == 1 for m in mine), any(m[2] == 1 for m in mine)))

    want, by_filter = {}, Counter()
    for part, order in itertools.product({r[0] for r in rows}, map("".join, itertools.permutations("ABCDE"))):
        left = everyone = [r for r in rows if r[0] == part]
        for step, name in enumerate(order, 1):
            out, failing = [r for r in left if r[1][name]], [r for r in everyone if r[1][name]]
            left = [r for r in left if not r[1][name]]
            want[part, order, step] = (len(left), len(out), len(failing) - len(out), sum(sum(r[1].values()) == 1 for r in failing),
                                       sum(r[2] for r in out), sum(r[3] for r in out))
            by_filter[part, name] += len(out)
    got = {tuple(r)[:3]: tuple(r)[3:] for r in filter_audit.audit(frame, marks).collect()}
    assert got == {k: (*v, by_filter[k[0], k[1][k[2] - 1]]) for k, v in want.items()}
    assert filter_audit.audit(frame.limit(0), marks).count() == 0
    assert filter_audit.audit(frame, marks.limit(0)).count() == len(want)

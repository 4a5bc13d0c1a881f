"""The document operators on small rows, odd ones included; all texts are made up for the tests."""

import hashlib
import itertools
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from scoreline.llm import (
    chunk_dedup,
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    personal_data,
    quality_classifier,
    quality_rules,
    queries,
    repeated_strings,
    toxicity,
)
from scoreline.llm.components import connected_components

COLUMNS = "doc_id long, text string, source string, owner string, node long"


def sentence(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("abcdefghijklmnoprstu") for _ in range(rng.randint(2, 8))) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    """Long, near and exact copies, a shared passage, nulls, repeated rows and clashing column names."""
    long, passage = sentence(1, 300), sentence(2, 60)
    texts = {1: long, 2: long, 3: long + " end", 4: passage + "\n" + sentence(3, 70), 5: sentence(4, 70) + "\n" + passage,
             6: None, 7: "", 8: " \n\n ", 9: "Ünï cödé " + sentence(5, 80), 10: "one", 11: sentence(6, 9000)}
    rows = [(k, t, "a" if k % 2 else None, "x", 5) for k, t in texts.items()]
    return spark.createDataFrame([*rows, rows[0], (None, sentence(7, 90), "a", None, None), (None, None, None, None, None)], COLUMNS)


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(k, k % 2, k % 2) for k in range(1, 9)], "doc_id long, quality int, toxic int")


def operators(docs, labels):
    items = docs.sparkSession.createDataFrame([("i1", sentence(2, 12)), (None, None), ("i2", "")], "item_id string, text string")
    yield "repeated_strings", lambda d: repeated_strings.remove_repeated_strings(d)
    yield "toxicity", lambda d: toxicity.score(d, toxicity.train(d, labels))
    yield "decontamination", lambda d: decontamination.find_items(d, items)
    yield "chunk_dedup", lambda d: chunk_dedup.remove_repeated_chunks(d)
    yield "quality", lambda d: quality_classifier.score(d, quality_classifier.train(d, labels))
    yield "line_dedup", lambda d: line_dedup.remove_repeated_lines(d)
    yield "packing", lambda d: packing.pack(d)
    yield "near_duplicates", lambda d: near_duplicates.near_duplicates(d)
    yield "quality_rules", lambda d: quality_rules.judge(d)
    yield "personal_data", lambda d: personal_data.find_personal_data(d, personal_data.train(d))


def test_every_row_has_a_result_and_empty_tables_work(docs, labels):
    for name, run in operators(docs, labels):
        assert run(docs).count() == docs.count(), name
        assert run(docs.limit(0)).count() == 0, name


def test_repeated_strings_match_brute_force(docs):
    rows = [(r.doc_id, (r.text or "").encode()) for r in docs.where("doc_id is not null").collect()]
    first = {}
    for i, t in rows:
        for k in range(len(t) - 49):
            first[t[k:k + 50]] = min(i, first.get(t[k:k + 50], i))
    want = set()
    for i, t in rows:
        gone = {k + j for k in range(len(t) - 49) if first[t[k:k + 50]] < i for j in range(50)}
        want.add((i, len(t), len(gone), hashlib.sha256(bytes(b for k, b in enumerate(t) if k not in gone)).hexdigest()))
    got = repeated_strings.remove_repeated_strings(docs).where("doc_id is not null")
    assert {tuple(r) for r in got.select("doc_id", "n_bytes", "n_removed", F.sha2("kept", 256)).collect()} == want


def test_chunks_of_a_passage_survive_an_insertion(docs):
    removed = {r.doc_id: r.n_removed for r in chunk_dedup.remove_repeated_chunks(docs).collect()}
    assert removed[1] == 0 and removed[2] > 1500 and removed[3] > 1400 and removed[5] > 200 and removed[9] == 0


def test_near_copies_share_a_component_and_one_stays(docs):
    part = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(docs).collect()}
    assert [part[k] for k in (1, 2, 3, 4, 5, 6, 7)] == [1, 1, 1, 4, 5, 6, 7]
    kept = near_duplicates.without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.where("doc_id <= 5").collect()) == [1, 4, 5]


def test_unlike_texts_with_equal_or_missing_ids_all_stay(spark):
    texts = [sentence(50 + k, 40) for k in range(4)]
    rows = [(None, texts[0]), (None, texts[1]), (None, texts[1]), (7, texts[2]), (7, texts[3])]
    kept = near_duplicates.without_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(r.text for r in kept.collect()) == sorted(texts)


def test_components_of_a_path_and_a_star(spark):
    links = [(k, k + 1) for k in range(40)] + [(100, 100 + k) for k in range(1, 30)] + [(7, 7)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {(r.node, r.component) for r in got} == {(k, 0) for k in range(41)} | {(100 + k, 100) for k in range(30)}


def test_fuzzy_lines_leave_one_of_each_group(spark):
    line = sentence(8, 40)
    near = line.replace(line.split()[20], "other", 1)
    frame = spark.createDataFrame([(1, f"{line}\nshort"), (2, f"{near}\nshort\n{sentence(9, 40)}"), (3, None)], "doc_id long, text string")
    got = {r.doc_id: r.text for r in line_dedup.remove_repeated_lines(frame).collect()}
    assert got == {1: f"{line}\nshort", 2: sentence(9, 40), 3: None}


def test_lines_left_are_those_of_comparing_all_pairs(spark):
    rng, lines = random.Random(3), ["Yes", "yes", "No", "", " "]
    for k in range(60):
        words = sentence(200 + k, rng.randint(3, 40)).split()
        for _ in range(rng.randint(1, 5)):
            copy = list(words)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            lines.append(" ".join(copy))
    rng.shuffle(lines)

    def strings(line):
        return set(re.findall(r"(?=(\S.{0,11}+))(?:(?<!\S)\S{1,12}|\S)", line))

    part = list(range(len(lines)))
    for a, b in itertools.combinations(range(len(lines)), 2):
        x, y = lines[a].lower(), lines[b].lower()
        long = min(len(x), len(y)) >= line_dedup.MIN_CHARS
        if x.strip() and (x == y or long and 5 * len(strings(x) & strings(y)) >= 4 * len(strings(x) | strings(y))):
            part = [part[a] if p == part[b] else p for p in part]
    want = [line for k, line in enumerate(lines) if not line.strip() or part[k] not in part[:k]]
    docs = spark.createDataFrame([(k // 10, "\n".join(lines[k:k + 10])) for k in range(0, len(lines), 10)], "doc_id long, text string")
    left = line_dedup.remove_repeated_lines(docs).orderBy("doc_id").collect()
    assert [line for r in left for line in r.text.split("\n") if line.strip()] == [line for line in want if line.strip()]


def test_columns_of_any_name_are_kept(spark):
    items = spark.createDataFrame([("i1", sentence(2, 12))], "item_id string, text string")
    stages = (quality_rules.apply_quality_rules, line_dedup.remove_repeated_lines, near_duplicates.without_near_duplicates,
              lambda d: decontamination.decontaminate(d, items))
    extra = ["hit_of", "removed_lines", "removed_places", "_key", "places", "owner", "key", "component", "n", "line", "host", "kept"]
    text = f"{sentence(60, 80)}\n{sentence(61, 80)}"
    frame = spark.createDataFrame([(1, text, "web", *extra)], ["doc_id", "text", "source", *extra])
    for stage in stages:
        left = stage(frame)
        assert left.columns == frame.columns and [tuple(r) for r in left.collect()] == [(1, text, "web", *extra)]


def test_line_pairs_under_one_template_are_all_found(spark):
    template = sentence(20, 60)
    pairs = [f"{template} {sentence(100 + k, 28)}" for k in range(300)]
    frame = spark.createDataFrame([(2 * k + n, f"{line}{end}") for k, line in enumerate(pairs) for n, end in enumerate(("", " more"))],
                                  "doc_id long, text string")
    got = {r.doc_id for r in line_dedup.remove_repeated_lines(frame).where("text <> ''").collect()}
    assert got == set(range(0, 600, 2))


def test_an_insertion_in_text_without_blanks_leaves_lines_alike(spark):
    line = sentence(30, 80).replace(" ", "")[:300]
    frame = spark.createDataFrame([(1, line), (2, f"{line[:5]}x{line[5:]}")], "doc_id long, text string")
    assert [r.text for r in line_dedup.remove_repeated_lines(frame).orderBy("doc_id").collect()] == [line, ""]


def test_texts_without_an_id_lose_only_their_own_lines(spark):
    a, b, c, d = (sentence(40 + k, 20) for k in range(4))
    frame = spark.createDataFrame([(None, f"{a}\n{b}"), (None, f"{c}\n{d}"), (None, f"{d}\n{a}")], "doc_id long, text string")
    left = [line for r in line_dedup.remove_repeated_lines(frame).collect() for line in r.text.split("\n") if line]
    assert sorted(left) == sorted([a, b, c, d])


def test_windows_of_items_are_found(docs):
    def found(items):
        frame = docs.sparkSession.createDataFrame(items, "item_id string, text string")
        return {r.doc_id: (r.hit, r.hit_items) for r in decontamination.find_items(docs, frame)
                .select("doc_id", decontamination.n_hit().alias("hit"), "hit_items").collect()}

    got = found([("b", sentence(2, 12).upper()), ("a", "ONE"), ("c", None)])
    assert got[4] == (12, ["b"]) and got[5] == (12, ["b"]) and got[10] == (1, ["a"]) and got[1] == (0, [])


def test_bucket_limits_are_optimal():
    rng = np.random.default_rng(3)
    for _ in range(20):
        length, count = np.sort(rng.choice(60, 7, False) + 1), rng.integers(1, 9, 7)

        def padded(limits, length=length, count=count):
            return sum(c * min(x for x in limits if x >= n) for n, c in zip(length, count, strict=True))

        best = min(padded((*rest, length[-1])) for rest in itertools.combinations(length[:-1], 2))
        assert padded(packing.best_limits(length, count, 3)) == best


def test_batches_fit_the_budget(docs):
    rows = packing.pack(docs, batch_tokens=1000).collect()
    sizes = {}
    for r in rows:
        assert r.n_tokens <= r.bucket
        sizes.setdefault((r.bucket, r.batch), []).append(r.place)
    assert all(len(p) == 1 or b * len(p) <= 1000 for (b, _), p in sizes.items())
    assert all(sorted(p) == list(range(len(p))) for p in sizes.values())


def test_boilerplate_lines_go_but_for_the_first(spark):
    shared, rows = "Read our cookie notice 2024 before you go on to the page", []
    for k in range(6):
        rows.append((k, f"{shared}\n{sentence(20 + k, 60)}", "host"))
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = {r.doc_id: r.text for r in quality_rules.apply_quality_rules(frame, max_documents=3).collect()}
    assert len(got) == 6 and sum(shared in t for t in got.values()) == 1 and shared in got[0]


def test_subsequence_kernel_matches_its_definition():
    def packed(word):
        return np.frombuffer(word.encode().ljust(8, b"\0"), "<u8").astype(np.uint64)

    for s, t in (("idiot", "idxiot"), ("abcabc", "cabab"), ("ab", "abc")):
        want = sum(toxicity.DECAY ** (i[-1] - i[0] + j[-1] - j[0] + 2)
                   for i in itertools.combinations(range(len(s)), 3) for j in itertools.combinations(range(len(t)), 3)
                   if all(s[a] == t[b] for a, b in zip(i, j, strict=True)))
        assert toxicity.kernel(packed(s), packed(t))[0, 0] == pytest.approx(want, rel=1e-5)


def test_classifiers_rank_held_out_documents(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.1/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    for module, label, least in ((quality_classifier, "quality", 0.98), (toxicity, "toxic", 0.88)):
        scored = module.score(docs, module.train(docs, labels.where(~held))).join(labels.where(held), "doc_id").toPandas()
        rank, good = scored["score"].rank(), scored[label] == 1
        n = good.sum()
        assert (rank[good].sum() - n * (n + 1) / 2) / (n * (len(good) - n)) > least, label


def test_patterns_match_plain_regular_expressions():
    # Made-up fragments: no real address or number.
    parts = ["a", "@", "b.c", ".", "1", "25", "4111 1111 1111 1111", "+1", "(2)", " ", "-", "_", "9.9.9.9", "300"]
    rng = random.Random(1)
    for _ in range(3000):
        text = "".join(rng.choice(parts) for _ in range(rng.randrange(1, 14)))
        mails = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
        assert [s for s in personal_data.plain_spans(text) if s[0] == "email"] == mails


def test_personal_data_is_counted_by_kind(spark, tmp_path):
    # Made-up addresses and numbers.
    rows = [(1, "a@b.example or c@d.example from 9.9.9.9"), (2, "4111 1111 1111 1111, +44 20 7946 0958"), (3, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = queries.document_personal_data(spark, str(tmp_path)).select("doc_id", "n_email", "n_ip", "n_card", "n_phone")
    assert sorted(map(tuple, found.collect())) == [(1, 2, 1, 0, 0), (2, 0, 0, 1, 1), (3, 0, 0, 0, 0)]


def test_one_writing_of_a_number_labels_another(spark):
    # All numbers are made up. Half of the texts have a phone number, half a card number, among harmless ones.
    rng = random.Random(11)

    def card():
        digits = "4" + "".join(rng.choice("0123456789") for _ in range(14))
        return next(" ".join(re.findall("....", digits + x)) for x in "0123456789" if personal_data.passes_luhn(digits + x))

    def phone():
        return "+44 20 " + " ".join("".join(rng.choice("0123456789") for _ in range(4)) for _ in range(2))

    rows = [(k, f"{sentence(k, 9)} {phone() if k % 2 else card()} {sentence(k + 1, 9)} {rng.randrange(10 ** 9)} {rng.randrange(3000)}") for k in range(400)]
    model = personal_data.train(spark.createDataFrame(rows, "doc_id long, text string"))
    text = "Call +44 20 7946 0958 today, or 020-7946-0958 at night. Not 020-7111-2222, 020-7111-2222."
    spans = personal_data.plain_spans(text)
    added = [(kind, text[start:end]) for kind, start, end in personal_data.added_spans(text, spans, model)]
    assert [text[start:end] for _, start, end in spans] == ["+44 20 7946 0958"] and added == [("phone", "020-7946-0958")]
    without_skips = personal_data.FieldModel(model.unary, model.pair * np.array([1, 0])[:, None, None])
    assert personal_data.added_spans(text, spans, without_skips) == []


def test_texts_of_one_length_without_an_id_lose_only_their_own_bytes(spark):
    first, a, b = (sentence(70 + k, 200)[:n] for k, n in enumerate((600, 200, 200)))
    texts = [first, f"{first[100:220]}{a}", f"{b}{first[300:420]}"]
    frame = spark.createDataFrame([(1, texts[0]), (None, texts[1]), (None, texts[2])], "doc_id long, text string")
    kept = {bytes(r.kept).decode() for r in repeated_strings.remove_repeated_strings(frame).collect()}
    assert kept == {first, a, b}
    whole = spark.createDataFrame([(1, first * 9), (None, a * 9 + first * 9), (None, first * 9 + b * 9)], "doc_id long, text string")
    left = [bytes(r.kept).decode() for r in chunk_dedup.remove_repeated_chunks(whole).where("doc_id is null").collect()]
    assert sorted(len(x) for x in left) != [3600, 3600] and any(a in x for x in left) and any(b in x for x in left)

"""Fuzzy line dedup: one line of each group of nearly equal lines stays in the corpus.

A line is the set of character strings of ``SHINGLE`` letters that begin at its words (and
at every letter further inside a longer word), so each character counts and an insertion in
text without blanks changes only the strings around it. The smallest
hash in each of ``BINS`` parts of the hash space is its signature; neighbouring bins are bands.
Lines that share a band are compared with the band's two hubs by the exact Jaccard
similarity of their strings, and the links are joined to components. Lines that are still
apart from a hub are then joined with the others on their rarest strings, of which two lines
that are alike always share one. Only DataFrame functions are used, and only hashes are
shuffled until a link has to be confirmed.

The first line of a component, by document id, text and place, stays; a missing id comes first.
Lines of fewer than ``MIN_CHARS`` characters, where one other letter can be another meaning, only
repeat equal ones (but for capitals); blank lines stay. A null text stays null; a
document whose lines all go keeps an empty text. Rows with equal ids and
texts keep equal lines; different texts with one id, or without, are told apart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from scoreline.llm.components import connected_components
from scoreline.llm.shared import discard, text_key, unused_name, written

SHINGLE = 12
BINS = 8
SIMILARITY = 80  # percent
MIN_CHARS = 16


def shingles(line: Column) -> Column:
    """The character strings of a line; each step skips to the next word, or one letter on past the first ``SHINGLE``."""
    return F.regexp_extract_all(line, F.lit(rf"(?=(\S.{{0,{SHINGLE - 1}}}+))(?:(?<!\S)\S{{1,{SHINGLE}}}+|\S)"), 1)


def line_bands(lines: DataFrame) -> DataFrame:
    """``node`` and ``key`` of each different line: a key for each filled signature bin and the next filled one.

    So a key always stands for two strings, unless a line has no second one, and a common string
    alone brings no unlike lines together. The minima are taken before anything is shuffled.
    """
    strings = lines.select("node", F.explode(shingles(F.lower("line"))).alias("string")).select("node", F.xxhash64("string").alias("h"))
    part = F.col("h").bitwiseAND(F.lit(BINS - 1))
    signature = strings.groupBy("node").agg(*(F.min(F.when(part == k, F.col("h"))).alias(f"v{k}") for k in range(BINS)))
    filled = signature.select("node", F.array_compact(F.array(*(f"v{k}" for k in range(BINS)))).alias("v"))
    keys = F.transform("v", lambda h, k: F.xxhash64(h, F.get("v", (k + 1) % F.size("v"))))
    return filled.select("node", F.explode(keys).alias("key"))


def numbered_lines(docs: DataFrame) -> DataFrame:
    """Lines that aren't blank: ``doc_id`` and ``text_key`` of the document, ``place`` in it, ``line`` and its ``node`` hash."""
    named = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_key().alias("text_key"), "text")
    lines = named.select("doc_id", "text_key", F.posexplode(F.split("text", "\n")).alias("place", "line"))
    return lines.where(F.col("line").rlike(r"\S")).withColumn("node", F.xxhash64(F.lower("line")))


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """The pairs ``(node, hub)`` that are at least ``percent`` alike, as links ``(a, b)``."""
    a, b = (sets.select(F.col("node").alias(x), F.col("of").alias(f"of_{x}")) for x in ("node", "hub"))
    both, sizes = F.size(F.array_intersect("of_node", "of_hub")), F.size("of_node") + F.size("of_hub")
    return written(pairs.join(a, "node").join(b, "hub").where(100 * both >= percent * (sizes - both))
                   .select(F.col("node").alias("a"), F.col("hub").alias("b")), "line-links")


def rarest_strings(sets: DataFrame, percent: int) -> DataFrame:
    """The strings of each line, rarest first, up to the last that can be the first one shared
    with a line ``percent`` alike: ``string``, its place ``at`` and the line's ``size``."""
    strings = sets.select("node", "component", F.size("of").alias("size"), F.explode("of").alias("string"))
    common = strings.groupBy(F.col("string").alias("s")).agg(F.count("*").alias("lines"))
    order = Window.partitionBy("node").orderBy("lines", "string")
    return (strings.join(common, F.col("string") == F.col("s")).withColumn("at", F.row_number().over(order) - 1)
            .where((F.col("lines") > 1) & (100 * (F.col("size") - F.col("at")) >= percent * F.col("size")))
            .select("node", "component", "size", "string", "at"))


def pairs_past_hubs(pairs: DataFrame, sets: DataFrame, part: DataFrame, percent: int) -> DataFrame:
    """Pairs of lines in different components that may be alike, among the lines of all hubs
    that have a line outside their component. Bands whose lines were all compared are left out.

    Of two lines that are alike, the shorter has the first shared string so near its start
    that few lines are filed there, however many share a template.
    """
    def placed(rows: DataFrame, node: str, component: str) -> DataFrame:
        found = part.select(F.col("node").alias("n"), F.col("component").alias(component))
        return rows.join(found, F.col(node) == F.col("n"), "left").drop("n").withColumn(component, F.coalesce(component, node))

    pairs = pairs.where("crowded")
    apart = placed(placed(pairs, "node", "own"), "hub", "centre").where("own <> centre").select(F.col("hub").alias("h")).distinct()
    wanted = pairs.join(apart, F.col("hub") == F.col("h"), "left_semi")
    wanted = wanted.select(F.col("node").alias("w")).union(wanted.select("hub")).distinct()
    strings = written(rarest_strings(placed(sets.join(wanted, F.col("node") == F.col("w"), "left_semi"), "node", "component"), percent), "line-strings")

    # A pair in two components has a line outside the largest component of their string.
    largest = (strings.groupBy(F.col("string").alias("s"), "component").agg(F.count("*").alias("n"))
               .groupBy("s").agg(F.max(F.struct("n", "component")).alias("top"), F.count("*").alias("parts")).where("parts > 1"))
    rare = written(strings.join(largest, F.col("string") == F.col("s"))
                   .select("node", "component", "size", "string", "at", (F.col("component") != F.col("top.component")).alias("outside")), "line-strings")
    discard(strings)
    short = rare.where((100 + percent) * (F.col("size") - F.col("at")) >= 2 * percent * F.col("size"))
    short = short.toDF(*(f"{c}_b" for c in short.columns))
    alike = (100 + percent) * F.least(F.col("size") - F.col("at"), F.col("size_b") - F.col("at_b")) >= percent * (F.col("size") + F.col("size_b"))
    met = (F.col("string") == F.col("string_b")) & (F.col("component") != F.col("component_b")) & (F.col("size_b") <= F.col("size")) & alike
    found = rare.where("outside").join(short, met).union(rare.where("not outside").join(short.where("outside_b"), met))
    found = written(found.select("node", F.col("node_b").alias("hub")).distinct(), "line-pairs")
    discard(rare)
    return found


def similar_lines(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Links between different lines that are at least ``percent`` alike."""
    lines = numbered_lines(docs).where(F.length("line") >= MIN_CHARS)
    filed = written(line_bands(lines), "line-bands")
    # With up to three lines in a band, its hubs are compared with all others and so is every pair.
    hubs = (filed.groupBy(F.col("key").alias("k")).agg(F.min("node").alias("low"), F.max("node").alias("high"), (F.count("*") > 3).alias("crowded"))
            .where("low <> high"))
    pairs = (filed.join(hubs, F.col("key") == F.col("k")).select("node", F.explode(F.array("low", "high")).alias("hub"), "crowded")
             .where("node <> hub").groupBy("node", "hub").agg(F.max("crowded").alias("crowded")))
    pairs = written(pairs, "line-pairs")
    discard(filed)
    wanted = pairs.select(F.col("node").alias("n")).union(pairs.select("hub")).distinct()
    texts = lines.select("node", "line").join(wanted, F.col("node") == F.col("n"), "left_semi").dropDuplicates(["node"])
    sets = written(texts.select("node", F.array_distinct(F.transform(shingles(F.lower("line")), lambda x: F.xxhash64(x))).alias("of")), "line-shingles")
    links = confirmed(pairs, sets, percent)
    part = connected_components(links)
    rest = pairs_past_hubs(pairs, sets, part, percent)
    links = links.union(confirmed(rest, sets, percent))
    discard(pairs, sets, rest)
    return links


def repeated_lines(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """Lines to remove, as a list of ``places`` for each ``doc_id`` and text."""
    part = connected_components(similar_lines(docs, percent))
    placed = (numbered_lines(docs).select("doc_id", "text_key", "place", "node").join(part.withColumnRenamed("node", "n"), F.col("node") == F.col("n"), "left")
              .select("doc_id", "text_key", "place", F.coalesce("component", "node").alias("component")))
    placed = written(placed, "line-components")
    first = (placed.groupBy(F.col("component").alias("c")).agg(F.min(F.struct("doc_id", "text_key", "place")).alias("first"), F.count("*").alias("n"))
             .where("n > 1"))
    return (placed.join(first, F.col("component") == F.col("c")).where(~F.struct("doc_id", "text_key", "place").eqNullSafe(F.col("first")))
            .groupBy("doc_id", "text_key").agg(F.collect_set("place").alias("places")))


def remove_repeated_lines(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """The documents, with their own columns, without the lines that repeat others."""
    return _with_places(docs, repeated_lines(docs, percent), unused_name(docs, "places")).select(*docs.columns)


def mark_repeated_lines(docs: DataFrame, percent: int = SIMILARITY) -> DataFrame:
    """As :func:`remove_repeated_lines`, with the places of the removed lines in ``removed_places``,
    in place of a column of that name."""
    own = [c for c in docs.columns if c.lower() != "removed_places"]
    marked = _with_places(docs.select(*own), repeated_lines(docs, percent), "removed_places")
    return marked.select(*own, "removed_places")


def _with_places(docs: DataFrame, gone: DataFrame, places: str) -> DataFrame:
    """The documents without the lines of ``gone``, whose places are added as the column ``places``."""
    owner, key = unused_name(docs, "owner"), unused_name(docs, "key")
    gone = gone.select(F.col("doc_id").alias(owner), F.col("text_key").alias(key), F.col("places").alias(places))
    rest = F.filter(F.split("text", "\n"), lambda line, place: ~F.array_contains(places, place))
    text = F.when(F.col(places).isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    same = F.col("doc_id").cast("long").eqNullSafe(F.col(owner)) & (text_key() == F.col(key))
    return docs.join(gone, same, "left").drop(owner, key).withColumn("text", text)

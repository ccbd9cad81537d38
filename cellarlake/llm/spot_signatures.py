"""Document fingerprints from spot signatures.

Natural text is full of common words, while menus, lists and tables are not.
Every common word is an anchor, and the content words that follow it, other
anchors skipped, form a chain.  The set of a text's chains is its fingerprint:
it holds still when text is added elsewhere or punctuation changes.  The start
of a text is an anchor as well, so each text with content words has a chain.
Where common words are rare, as in lists or other languages, every word that
the chain of the last anchor does not reach starts a chain of its own, so
changes show all along the text.

Everything here is DataFrame expressions; no Python runs on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Anchors: the commonest words of English, German, French and Spanish.
ANCHORS = (
    "a an and are as at be by for from has he in is it its of on or that the this to was were will with "
    "als auf das dem den der des die ein eine es für im ist mit nicht sich sie und von zu "
    "au aux avec ce dans de des du elle en est et la le les pas plus pour que qui sur un une "
    "al como con del el las lo los no para por se su y"
).split()
CHAIN = 3
#: Rows that one window of consecutive documents holds, and the most windows.
WINDOW_ROWS, MOST_WINDOWS = 2000, 4096


def spot_signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct hashes of the chains that follow the anchors of ``text``; empty for NULL.

    Words are runs of letters and digits in lower case.  At the end of a text
    the chains of anchors may be shorter; words out of reach of an anchor only
    start full chains.
    """
    word = r"[\p{L}\p{N}]"
    anchor = rf"(?<!{word})(?:{'|'.join(dict.fromkeys(ANCHORS))})(?!{word})"
    plain = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), anchor, "\x01")
    marked = F.concat(F.lit("\x01 "), F.regexp_replace(plain, r"[^\p{L}\p{N}\x01]+", " "))
    reached = rf"\x01[ \x01]*+(?=({word}++(?:[ \x01]++{word}++){{0,{chain - 1}}}))"
    unreached = rf"(?<= ){word}++ (?=(?:{word}++ ){{{chain - 1}}}({word}++(?:[ \x01]++{word}++){{{chain - 1}}}))"
    chains = F.concat(*(F.regexp_extract_all(marked, F.lit(p), F.lit(1)) for p in (reached, unreached)))
    return F.array_sort(F.array_distinct(F.transform(chains, lambda c: F.hash(F.replace(c, F.lit(" \x01"), F.lit(""))))))


def fingerprint(signatures: Column) -> Column:
    """Signatures as one string of 8 hexadecimal digits each."""
    digits = lambda s: F.lpad(F.lower(F.hex(s.cast("bigint") + F.lit(2**31))), 8, "0")
    return F.array_join(F.transform(signatures, digits), "")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard similarity of two signature sets, from 0 to 1; two empty sets are alike."""
    shared = F.size(F.array_intersect(a, b))
    return F.coalesce(F.try_divide(shared, F.size(a) + F.size(b) - shared), F.lit(1.0))


def similar_documents(signed: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Pairs ``id_a < id_b`` with a ``likeness`` of ``threshold`` or more, from rows ``id, signatures``.

    Sets whose lengths differ by more than the threshold allows cannot be
    alike, so sets are partitioned by length and meet only within a partition
    and the next.  Two alike sets also share one of their rarest signatures,
    so only those are indexed: as many as may miss the other set, and one
    more.  Each set of signatures is compared once and stands for all its
    documents by their smallest id; empty sets have no pairs.
    """
    least = threshold * (1 - 1e-9)  # products of lengths must not round up past a pair exactly at the threshold
    sets = signed.where(F.size("signatures") > 0).groupBy("signatures").agg(F.min("id").alias("id"))
    sets = sets.withColumn("n", F.size("signatures"))
    spread = sets.select("id", "n", F.explode("signatures").alias("signature"))
    frequency = spread.groupBy("signature").agg(F.count(F.lit(1)).alias("times")).where("times > 1")
    unique = F.coalesce("times", F.lit(1))
    ranked = spread.join(frequency, "signature", "left").groupBy("id", "n").agg(
        F.array_sort(F.collect_list(F.struct(unique.alias("times"), "signature"))).alias("by_rarity")
    )
    indexed = F.col("n") - F.ceil(F.col("n") * least) + 1
    part = F.floor(F.log("n") / -F.log(F.lit(least)))
    index = ranked.select(
        "id", "n", part.alias("part"), F.explode(F.slice("by_rarity", F.lit(1), indexed.cast("int"))).alias("entry")
    ).where("entry.times > 1").select("id", "n", "part", "entry.signature")
    other = index.select(F.col("id").alias("id_b"), F.col("n").alias("n_b"), F.col("part").alias("part_b"), "signature")
    near = other.select("id_b", "n_b", "signature", F.explode(F.array(F.col("part_b"), F.col("part_b") - 1)).alias("part"))
    pairs = (
        index.join(near, ["signature", "part"])
        .where((F.col("id") != F.col("id_b")) & (F.least("n", "n_b") >= least * F.greatest("n", "n_b")))
        .select(F.least("id", "id_b").alias("id_a"), F.greatest("id", "id_b").alias("id_b")).distinct()
    )
    return (
        pairs.join(sets.select(F.col("id").alias("id_a"), F.col("signatures").alias("a")), "id_a")
        .join(sets.select(F.col("id").alias("id_b"), F.col("signatures").alias("b")), "id_b")
        .select("id_a", "id_b", likeness(F.col("a"), F.col("b")).alias("likeness")).where(F.col("likeness") >= threshold)
    )


def with_next_document(docs: DataFrame, carried: list[str], id_column: str = "doc_id") -> DataFrame:
    """``docs`` with ``next_<column>`` of the document of next smaller id; the smallest id is followed by the largest.

    Ids must be unique and not NULL.  Documents are dealt to windows of
    consecutive ids, so texts are moved once and no task holds them all.  Each
    window also gets a copy of the document that follows its last one.
    """
    ids = docs.select(F.col(id_column).alias("id"))
    windows = max(1, min(MOST_WINDOWS, ids.count() // WINDOW_ROWS))
    shares = [i / windows for i in range(1, windows)]
    bounds = sorted(set(ids.agg(F.percentile_approx("id", shares, 100_000)).first()[0] or [])) if shares else []
    window = lambda id_: F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= id_)) if bounds else F.lit(0)
    firsts = ids.groupBy(window(F.col("id")).alias("window")).agg(F.max("id").alias("first")).collect()
    firsts.sort(key=lambda row: -row["window"])
    follows = {firsts[(i + 1) % len(firsts)]["first"]: row["window"] for i, row in enumerate(firsts)}
    wanted_by = F.lit(None).cast("int")
    if follows:
        wanted_by = F.map_from_arrays(F.array(*map(F.lit, follows)), F.array(*map(F.lit, follows.values())))[F.col(id_column)]
    place = lambda number, copied: F.struct(number.alias("window"), F.lit(copied).alias("copied"))
    places = F.array_compact(F.array(place(window(F.col(id_column)), False),
                                     F.when(wanted_by.isNotNull(), place(wanted_by, True))))
    order = Window.partitionBy("_place.window").orderBy("_place.copied", F.col(id_column).desc())
    return (
        docs.select("*", F.explode(places).alias("_place"))
        .select(*docs.columns, "_place.copied", *(F.lead(c).over(order).alias(f"next_{c}") for c in carried))
        .where("NOT copied").drop("copied")
    )

"""Which sources of a language use words unlike the others, and which words set them apart.

Tasks count words with Arrow's own functions and pass on partial counts.  Those
are merged by word, and words that too few documents hold are dropped.  The rest
is cut into shards of words; each shard holds, as one column per source, how
often the source uses each word, and adds its part to the divergence of every
pair of sources.

Shares are whole numbers out of ``SCALE``, so results are exact and do not depend
on how the work is divided.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnstile.functions.stats import int_div
from turnstile.llm.texts import slices
from turnstile.session import ensure_checkpoint_dir

#: ASCII characters other than letters stand between words.
BETWEEN_WORDS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
SCALE = 1_000_000_000
#: Added to every count, so that no share is 0.
SMOOTHING = 2
#: Words in one shard.
SHARD_WORDS = 10_000
#: Cells of a shard that are compared at once.
BLOCK_CELLS = 1 << 20

_COUNTS = "lang string, source string, term string, n long, docs long"


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How often each language and source uses each word of a batch, and in how many documents."""
    for batch in slices(batches):
        words = pc.split_pattern_regex(pc.ascii_lower(batch["text"]), BETWEEN_WORDS)
        coded = words.flatten().dictionary_encode()
        found = pa.table({"doc": pc.list_parent_indices(words), "term": coded.indices}).group_by(["doc", "term"]).aggregate([([], "count_all")])
        lang, source = (batch[name].dictionary_encode() for name in ("lang", "source"))
        keyed = pa.table(
            {"lang": lang.indices.take(found["doc"]), "source": source.indices.take(found["doc"]), "term": found["term"], "n": found["count_all"]}
        )
        sums = keyed.group_by(["lang", "source", "term"]).aggregate([("n", "sum"), ("n", "count")]).combine_chunks()
        named = {"lang": lang.dictionary.take(sums["lang"]), "source": source.dictionary.take(sums["source"]), "term": coded.dictionary.take(sums["term"])}
        table = pa.table(named | {"n": sums["n_sum"], "docs": sums["n_count"]})
        # A text that begins or ends between words yields an empty piece there.
        yield from table.filter(pc.not_equal(table["term"], "")).to_batches()


def kept_counts(docs: DataFrame, min_docs: int) -> DataFrame:
    """``lang``, ``term``, ``source`` and ``n`` for the words that at least ``min_docs`` documents of their language hold.

    Partial counts are dealt out by language and word once; both sums are made there.
    """
    counts = docs.mapInArrow(_word_counts, _COUNTS).repartition("lang", "term")
    sums = counts.groupBy("lang", "term", "source").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
    return sums.withColumn("held_by", F.sum("docs").over(Window.partitionBy("lang", "term"))).where(F.col("held_by") >= min_docs).select("lang", "term", "source", "n")


def _share(n: Column, total: Column, terms: Column) -> Column:
    """A smoothed share out of ``SCALE``, rounded down, plus 1."""
    exact = lambda c: c.cast("decimal(38,0)")
    return (1 + int_div(exact(n + SMOOTHING) * SCALE, exact(total + SMOOTHING * terms))).cast("bigint")


def _pair_sums(key: tuple, shard: pa.Table) -> pa.Table:
    """What one shard's words add to the divergence of each ordered pair of sources.

    Rows without a word give each source's share of a word it never uses.
    """
    shard = shard.combine_chunks()
    rare = pc.is_null(shard["term"])
    base, used = shard.filter(rare), shard.filter(pc.invert(rare)).combine_chunks()
    names = base["source"]
    unused = base["share"].to_numpy()
    place = pc.index_in(used["source"], names).to_numpy()
    terms = used["term"].combine_chunks().dictionary_encode() if used.num_rows else pa.array([], pa.string()).dictionary_encode()
    if isinstance(terms, pa.ChunkedArray):
        terms = terms.combine_chunks()
    row, share = terms.indices.to_numpy(), used["share"].to_numpy()
    order = np.argsort(row, kind="stable")
    row, place, share = row[order], place[order], share[order]
    total = np.zeros((len(names), len(names)), np.int64)
    step = max(1, BLOCK_CELLS // max(1, len(names)))
    for lo in range(0, len(terms.dictionary), step):
        hi = min(lo + step, len(terms.dictionary))
        some = slice(*np.searchsorted(row, [lo, hi]))
        columns = np.repeat(unused[:, None], hi - lo, axis=1)
        columns[place[some], row[some] - lo] = share[some]
        for i, own in enumerate(columns):
            total[i] += ((own - columns) ** 2 // (own + columns)).sum(axis=1)
    one, other = np.nonzero(~np.eye(len(names), dtype=bool))
    names = names.combine_chunks() if isinstance(names, pa.ChunkedArray) else names
    return pa.table(
        {"lang": pa.array([key[0].as_py()] * len(one), pa.string()), "source": names.take(pa.array(one)), "item": names.take(pa.array(other)), "value": total[one, other]}
    )


def source_divergence(docs: DataFrame, min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """Compare the sources of each language by their words: lang, source, part, item, value, rank.

    Part ``pair`` has the divergence from each other source of the language;
    part ``term`` the ``top_terms`` words that a source uses more than its
    language does, by their part in the divergence from it.  Ranks go from the
    highest value down, ties by item.

    ``docs`` has ``text``, ``lang`` and ``source``, NULL counting as ''; other
    columns are ignored, and repeated rows count each time.  Sources without
    words count as well; a language with one source has no pairs.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    counts = kept_counts(docs, min_docs).checkpoint()
    words = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = words.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("n").alias("lang_total"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    nothing = F.lit(0).cast("bigint")
    sources = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(langs, "lang", "left")
    sources = sources.fillna(0, ["total", "terms", "lang_total"]).checkpoint()

    shared = counts.join(sources, ["lang", "source"]).withColumn("share", _share(F.col("n"), F.col("total"), F.col("terms")))
    last_shard = F.floor(F.col("terms") / SHARD_WORDS)
    # Without words every share would be a fraction of nothing; it is not used then.
    never = F.when(F.col("terms") > 0, _share(nothing, F.col("total"), F.col("terms"))).otherwise(nothing)
    unused = sources.select("lang", "source", F.lit(None).cast("string").alias("term"), never.alias("share"), F.explode(F.sequence(nothing, last_shard)).alias("shard"))
    used = shared.select("lang", "source", "term", "share", F.pmod(F.xxhash64("term"), last_shard + 1).alias("shard"))
    pairs = used.unionByName(unused).groupBy("lang", "shard").applyInArrow(_pair_sums, "lang string, source string, item string, value long")
    pairs = pairs.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    against = words.withColumnRenamed("n", "lang_n")
    own, whole = F.col("share"), _share(F.col("lang_n"), F.col("lang_total"), F.col("terms"))
    terms = shared.join(against, ["lang", "term"]).withColumn("whole", whole).where(own > F.col("whole"))
    value = int_div((own - F.col("whole")) * (own - F.col("whole")), own + F.col("whole"))
    terms = terms.select("lang", "source", F.col("term").alias("item"), value.alias("value"))

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    columns = lambda part: ["lang", "source", F.lit(part).alias("part"), "item", "value", "rank"]
    best = terms.withColumn("rank", rank).where(F.col("rank") <= top_terms)
    return pairs.withColumn("rank", rank).select(*columns("pair")).unionByName(best.select(*columns("term")))

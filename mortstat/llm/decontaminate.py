"""Finding benchmark items in a corpus with a positional inverted index.

The index stores postings of corpus tokens: term, document, position, and the
terms around it. A phrase is looked up from its rarest term in the corpus. That
term's postings, shifted by its offset in the phrase, are the places where the
phrase can begin; the neighbouring terms stored with them take the place of the
lists of the phrase's other terms, and intersecting them gives exact phrases, and
phrases whose terms are close together in another order.

Only terms that are the rarest of some phrase are indexed, so a common word costs
nothing unless a phrase has no rarer one.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mortstat.session import fresh_dir

#: Consecutive words of an item that make a match; a shorter item is one phrase.
WINDOW = 13
#: Terms looked up in one pass over the corpus: 8 bytes each are broadcast. More terms take more passes.
TERMS_PER_PASS = 500_000
_BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_of(text: Column) -> Column:
    """Words of a text, with A-Z in lower case; a null text has none."""
    text = F.coalesce(text, F.lit(""))
    plain = F.octet_length(text) == F.length(text)  # lower() changes A-Z alone, and is much faster
    lowered = F.when(plain, F.lower(text)).otherwise(F.translate(text, _UPPER, _LOWER))
    return F.array_remove(F.split(lowered, _BETWEEN_WORDS), "")


def _in_passes(terms: DataFrame, look_up: Callable[[DataFrame], DataFrame], per_pass: int) -> DataFrame:
    """``look_up`` over all ``terms`` (a column ``term`` of hashes), in blocks that are small enough to broadcast."""
    passes = max(1, -(-terms.count() // per_pass))
    blocks = [terms.where(F.pmod("term", F.lit(passes)) == i) for i in range(passes)]
    return reduce(DataFrame.unionByName, [look_up(F.broadcast(b)) for b in blocks])


def term_counts(corpus: DataFrame, terms: DataFrame, per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """How often each of ``terms`` occurs in the whole corpus (terms that do not occur have no row)."""
    tokens = corpus.select(F.explode_outer("words").alias("word")).select(F.xxhash64("word").alias("term"))
    return _in_passes(terms, lambda block: tokens.join(block, "term").groupBy("term").agg(F.count(F.lit(1)).alias("n")), per_pass)


def postings(corpus: DataFrame, terms: DataFrame, reach: int, per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """Positional postings of ``terms``: term, doc_id, position, and up to ``reach`` words before (nearest first) and after."""
    tokens = corpus.select("doc_id", "words", F.posexplode_outer("words").alias("position", "word")).withColumn("term", F.xxhash64("word"))
    at = F.col("position")
    before = F.reverse(F.slice("words", F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach))))
    after = F.slice("words", at + 2, F.lit(reach))
    return _in_passes(
        terms,
        lambda block: tokens.join(block, "term").select("term", "doc_id", "position", "word", before.alias("before"), after.alias("after")),
        per_pass,
    )


def rarest_terms(items: DataFrame, counts: DataFrame, window: int) -> DataFrame:
    """For each window of each item its rarest term: term, item_id, word, words before and after, and how many must match.

    Windows with a term that the corpus lacks cannot occur and give no row.
    """
    numbered = items.select("item", "item_id", "words", F.posexplode("words").alias("at", "word")).withColumn("term", F.xxhash64("word"))
    counted = numbered.join(counts, "term", "left").groupBy("item").agg(
        F.first("item_id").alias("item_id"),
        F.first("words").alias("words"),
        F.array_sort(F.collect_list(F.struct("at", F.coalesce("n", F.lit(0)).alias("n"), "term"))).alias("seen"),
    )
    size = F.size("words")
    starts = F.sequence(F.lit(1), F.greatest(size - window + 1, F.lit(1)))
    by_count = F.transform("seen", lambda s: F.struct(s["n"], s["at"], s["term"]))
    rarest = F.array_distinct(F.transform(starts, lambda s: F.array_min(F.slice(by_count, s, F.lit(window)))))
    at = F.col("r.at")
    reach = window - 1
    return (
        counted.select("item_id", "words", F.explode(rarest).alias("r"))
        .where("r.n > 0")
        .select(
            F.col("r.term").alias("term"),
            "item_id",
            F.get("words", at).alias("item_word"),
            F.reverse(F.slice("words", F.greatest(at - reach + 1, F.lit(1)), F.least(at, F.lit(reach)))).alias("item_before"),
            F.slice("words", at + 2, F.lit(reach)).alias("item_after"),
            F.least(size, F.lit(window)).alias("needed"),
        )
    )


def _equal_run(left: Column, right: Column) -> Column:
    """How many elements two arrays have in common from their beginning."""
    same = F.zip_with(left, right, lambda a, b: a.eqNullSafe(b))
    first = F.array_position(same, False)
    return F.when(first > 0, first - 1).otherwise(F.size(same)).cast("int")


def find_items(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """Where benchmark items occur in documents: doc_id, item_id, kind, first, last.

    ``kind`` is ``phrase`` for ``window`` or more consecutive words of the item (all
    of it, if it is shorter), at the words ``first`` to ``last`` of the document, or
    ``proximity`` where as many different words of the item stand around the rarest one, but in
    another order or with gaps. Null texts have no words. The index is kept as a
    table in the shared folder, so a lost executor costs no second build.
    """
    spark = documents.sparkSession
    corpus = documents.select("doc_id", words_of(F.col("text")).alias("words"))
    items = benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0).distinct()
    items = items.withColumn("item", F.struct("item_id", "words"))
    terms = items.select(F.explode("words").alias("word")).select(F.xxhash64("word").alias("term")).distinct().checkpoint()
    anchors = rarest_terms(items, term_counts(corpus, terms, per_pass), window).checkpoint()
    index = f"{fresh_dir(spark, 'postings')}"
    postings(corpus, anchors.select("term").distinct(), window - 1, per_pass).write.parquet(index)

    met = spark.read.parquet(index).join(anchors, "term").where(F.col("word") == F.col("item_word"))
    back, ahead = _equal_run(F.col("before"), F.col("item_before")), _equal_run(F.col("after"), F.col("item_after"))
    near = F.concat("item_before", F.array("item_word"), "item_after")
    # Common words count once, and so do those that are needed.
    around = F.size(F.array_intersect(F.concat("before", F.array("word"), "after"), near))
    enough = F.least(F.col("needed"), F.size(F.array_distinct(near)))
    return (
        met.select("doc_id", "item_id", "position", "needed", back.alias("back"), ahead.alias("ahead"), (around >= enough).alias("around"))
        .withColumn("kind", F.when(F.col("back") + F.col("ahead") + 1 >= F.col("needed"), "phrase").when(F.col("around"), "proximity"))
        .where(F.col("kind").isNotNull())
        .select("doc_id", "item_id", "kind", (F.col("position") - F.col("back")).alias("first"), (F.col("position") + F.col("ahead")).alias("last"))
        .distinct()
    )


def contamination(documents: DataFrame, benchmark: DataFrame, window: int = WINDOW, per_pass: int = TERMS_PER_PASS) -> DataFrame:
    """One row per document: doc_id, n_words, n_hit, item_ids, contaminated.

    ``n_hit`` counts the document's words inside any phrase of an item; a document is
    contaminated when they are a twentieth of its words or more. ``item_ids`` are the
    items' distinct ids as sorted strings; an item without an id counts towards ``n_hit``
    alone. Rows that share a doc_id are taken as copies of one document.
    """
    found = find_items(documents, benchmark, window, per_pass).where("kind = 'phrase'").drop("kind")
    spans = found.groupBy("doc_id", "first").agg(F.max("last").alias("last"))
    earlier = Window.partitionBy("doc_id").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    begin = F.greatest(F.col("first"), F.coalesce(F.max("last").over(earlier) + 1, F.col("first")))
    hit = spans.withColumn("fresh", F.greatest(F.col("last") - begin + 1, F.lit(0))).groupBy("doc_id").agg(F.sum("fresh").alias("n_hit"))
    ids = found.groupBy("doc_id").agg(F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("item_ids"))
    hit = hit.join(ids, hit["doc_id"].eqNullSafe(ids["doc_id"])).select(hit["doc_id"].alias("hit_id"), "n_hit", "item_ids")
    sized = documents.select("doc_id", F.size(words_of(F.col("text"))).cast("bigint").alias("n_words"))
    n_hit = F.coalesce("n_hit", F.lit(0))
    return sized.join(hit, sized["doc_id"].eqNullSafe(hit["hit_id"]), "left").select(
        "doc_id",
        "n_words",
        n_hit.alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<string>")).alias("item_ids"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
    )

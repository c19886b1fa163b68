"""Find licences in documents, with Spark expressions only.

Overlapping windows slide over a text, each longer than the licence texts of its size,
so whatever place a licence has, one window holds all of it.  MinHash bands of a window
retrieve the licence texts it may hold, by a join, and the share of a text's shingles
inside the window decides.  A window that holds a licence text is at least 0.37 similar to
it, so it shares one of BANDS bands with a probability above 0.9999.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from catalog_features.llm.license_texts import LICENSE_TEXTS
from catalog_features.operators.barrier import computed_once

WORD = r"[\p{L}\p{N}]+"
#: Words per shingle; texts of fewer words than the first have shingles of the second size.
SHINGLE_WORDS, SHORT_SHINGLE_WORDS = 5, 3
MIN_CONTAINED = 0.75
BANDS = 24
#: Sizes of windows in shingles grow by this factor; a window begins at every quarter of its size.
GROWTH = 1.5
#: Bits of the table that tells shingles of no licence text.  It has this size whatever the number of texts.
BITS = 1 << 20


def _words(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(WORD), F.lit(0))


def _shingles(words: str, width: int) -> Column:
    """Fingerprints of each ``width`` consecutive words; none for shorter texts."""
    def one(i: Column) -> Column:
        return F.xxhash64(*(F.get(words, i + k) for k in range(width)))

    n = F.size(words)
    return F.when(n >= width, F.transform(F.sequence(F.lit(0), n - width), one)).otherwise(F.array().cast("array<bigint>"))


def _bands(shingles: str) -> Column:
    """One key per band: its number and the least hash of the shingles."""
    def band(k: int) -> Column:
        return F.xxhash64(F.lit(k), F.array_min(F.transform(shingles, lambda h: F.xxhash64(h, F.lit(k)))))

    return F.array(*(band(k) for k in range(BANDS)))


def _size_class(n: int) -> int:
    """The least size of windows that holds ``n`` shingles."""
    size = 1
    while size < n:
        size = max(size + 1, int(size * GROWTH))
    return size


def find_licenses(docs: DataFrame, texts: dict[str, list[str]] | None = None) -> DataFrame:
    """``doc_id, license, contained, first_word, n_words``: one row per document and
    licence found, where it is found best.

    ``contained`` is the share of a licence text's five-word shingles in the document's
    window, at least 3/4; shorter texts match whole.  ``first_word`` and ``n_words`` tell
    where the found words are.  A licence whose words lie inside a better match of another
    is left out, so the text of one licence isn't taken for a similar one.  Case and
    punctuation don't count.  Null and empty texts hold nothing.  Rows that repeat a
    ``doc_id`` count as one document; other columns are ignored.
    """
    spark = docs.sparkSession
    rows = [(name, text) for name, several in (LICENSE_TEXTS if texts is None else texts).items() for text in several]
    known = spark.createDataFrame(rows, "license string, notice string").select("license", _words(F.col("notice")).alias("words"))
    read = computed_once(docs.select("doc_id", F.xxhash64("text").alias("print"), _words(F.col("text")).alias("words")))
    found = _find_width(read, known.where(F.size("words") >= SHINGLE_WORDS), SHINGLE_WORDS).unionByName(
        _find_width(read, known.where(F.size("words") < SHINGLE_WORDS), SHORT_SHINGLE_WORDS))
    return _best(found)


def _maybe(shingles: list[int]) -> Column:
    """A table of bits, as longs: two bits are set for every shingle."""
    table = [0] * (BITS // 64)
    for shingle in shingles:
        for bit in (shingle % BITS, (shingle >> 24) % BITS):
            table[bit // 64] |= 1 << bit % 64
    signed = (str(word - (1 << 64) if word >> 63 else word) for word in table)
    return F.split(F.lit(",".join(signed)), ",").cast("array<bigint>")


def _find_width(read: DataFrame, known: DataFrame, width: int) -> DataFrame:
    """``doc_id, print, license, matched, contained, first_word, n_words`` of every window that
    holds a licence text; ``print`` tells apart the texts of a repeated ``doc_id``."""
    # The licence texts are a short list that this library, or the caller, brings along.
    known = known.select("license", F.array_distinct(_shingles("words", width)).alias("shingles"))
    known = known.where(F.size("shingles") > 0)
    listed = known.collect()
    table = _maybe(sorted({h for row in listed for h in row["shingles"]}))

    def is_set(bit: Column) -> Column:
        return F.bit_get(F.get(table, F.shiftright(bit, 6).cast("int")), bit.bitwiseAND(F.lit(63).cast("bigint")).cast("int")) == 1

    def maybe(h: Column) -> Column:
        return is_set(F.pmod(h, F.lit(BITS).cast("bigint"))) & is_set(F.pmod(F.shiftright(h, 24), F.lit(BITS).cast("bigint")))

    # A window without shingles of licence texts can't hold one.
    rows = computed_once(read.select("doc_id", "print", _shingles("words", width).alias("shingles")))
    hits = F.filter(F.transform("shingles", lambda h, i: F.when(maybe(h), i)), lambda i: i.isNotNull())
    rows = computed_once(rows.withColumn("hits", hits)).where(F.size("hits") > 0)

    sizes: dict[int, int] = {}
    for row in listed:
        n = len(row["shingles"])
        sizes[_size_class(n)] = min(n, sizes.get(_size_class(n), n))

    def windows(size: int, least: int) -> Column:
        """Start and length of each window that has enough hits for the smallest text of this size."""
        step = max(1, size // 4)
        length = size + step - 1
        first = F.flatten(F.transform("hits", lambda h: F.transform(
            F.sequence(F.lit(0), F.lit((length - 1) // step)), lambda k: (F.floor(h / step).cast("int") - k) * step)))
        enough = F.filter(F.array_distinct(first), lambda start: (start >= 0) & (
            F.size(F.filter("hits", lambda h: (h >= start) & (h < start + length))) >= MIN_CONTAINED * least))
        return F.transform(enough, lambda start: F.struct(start.alias("start"), F.lit(length).alias("length"), F.lit(size).alias("size")))

    if not sizes:
        rows, sizes = rows.limit(0), {1: 1}
    found = rows.select("doc_id", "print", "shingles", F.inline(F.flatten(F.array(*(windows(*item) for item in sorted(sizes.items()))))))
    found = computed_once(found.select("doc_id", "print", "start", "size", F.slice("shingles", F.col("start") + 1, F.col("length")).alias("window")))
    size_class = F.array(*(F.struct(F.lit(n).alias("n"), F.lit(_size_class(n)).alias("size")) for n in {len(r["shingles"]) for r in listed} or {1}))
    bands = known.select("license", "shingles", F.element_at(F.filter(size_class, lambda c: c["n"] == F.size("shingles")), 1)["size"].alias("size"),
                         F.explode(_bands("shingles")).alias("band"))
    # One row per licence text and band, so the broadcast is as small as the list of texts.
    pairs = found.withColumn("band", F.explode(F.array_distinct(_bands("window")))).join(F.broadcast(bands), ["band", "size"])
    matched = F.size(F.array_intersect("window", "shingles"))
    places = F.filter(F.transform("window", lambda h, i: F.when(F.array_contains("shingles", h), i)), lambda i: i.isNotNull())
    return (pairs.withColumn("matched", matched).where(F.col("matched") >= MIN_CONTAINED * F.size("shingles"))
            .select("doc_id", "print", "license", "matched", (F.col("matched") / F.size("shingles")).alias("contained"), "start", places.alias("places"))
            .select("doc_id", "print", "license", "matched", "contained", (F.col("start") + F.array_min("places")).alias("first_word"),
                    (F.array_max("places") - F.array_min("places") + width).alias("n_words")))


def _best(found: DataFrame) -> DataFrame:
    """Each document's licences, without those that are part of a better match."""
    order = F.struct("matched", "contained", (-F.col("first_word")).alias("back"), "n_words", "license", "print")
    best = found.groupBy("doc_id", "license").agg(F.max(order).alias("best"))
    # At most one entry per licence and document.
    several = best.groupBy("doc_id").agg(F.collect_list("best").alias("all"))

    def overlap(a: Column, b: Column) -> Column:
        return (a["print"] == b["print"]) & (-a["back"] < -b["back"] + b["n_words"]) & (-b["back"] < -a["back"] + a["n_words"])

    kept = F.filter("all", lambda a: ~F.exists("all", lambda b: (b > a) & overlap(a, b)))
    return several.select("doc_id", F.explode(kept).alias("one")).select(
        "doc_id", "one.license", "one.contained", (-F.col("one.back")).cast("long").alias("first_word"),
        F.col("one.n_words").cast("long").alias("n_words"))

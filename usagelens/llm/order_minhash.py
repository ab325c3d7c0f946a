"""Order MinHash: fingerprints whose likeness follows the edit distance of texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

SPACE = r"[\x20\x09-\x0D]"
# Runs of characters in scripts that are written without spaces, and any run longer than this, are
# read in overlapping pieces of so many characters, one from each character on.
UNSPACED = "[" + "".join(rf"\p{{Is{script}}}" for script in (
    "Han", "Hiragana", "Katakana", "Thai", "Lao", "Khmer", "Myanmar", "Tibetan")) + "]"
LONG_WORD, PIECE = 24, 4
# Packed values hold a hash in the high bits and a place in the text in the low ones.
PLACE_BITS = 30
PLACE = (1 << PLACE_BITS) - 1
# Every fingerprint has up to this many tuples, each of the least k-mers of one hash range.
RANGE_BITS = 6
# A tuple is kept as the number of its range and this many bits of its hash.
HASH_BITS = 32 - RANGE_BITS
NO_ID = -(1 << 63)


def _high(value: Column) -> Column:
    return value.bitwiseAND(F.lit(~PLACE))


def _place(value: Column) -> Column:
    return value.bitwiseAND(F.lit(PLACE))


def _range(value: Column) -> Column:
    return F.shiftright(value, 64 - RANGE_BITS)


def _unspaced(run: Column) -> Column:
    # Looking up scripts is slow, and ASCII text has none of these.
    return (F.length(run) > LONG_WORD) | (
        (F.octet_length(run) > F.length(run)) & run.rlike(UNSPACED))


def _pieces(run: Column) -> Column:
    pieces = F.regexp_extract_all(run, F.lit(f"(?s)(?=(.{{1,{PIECE}}}))."), F.lit(1))
    return F.when(_unspaced(run), pieces).otherwise(F.array(run))


def with_signature(docs: DataFrame, text: str, name: str) -> DataFrame:
    """Add ``name``, the signature of column ``text``: an array of numbers.

    A k-mer is a token with the one after it. Sorting packed (hash, place) values puts repeats of
    a k-mer side by side in text order, which numbers them. K-mer and number are hashed together,
    so every occurrence counts as one of its own. These hashes fall into ranges. The two least of
    each range are put back into text order and hashed together, so both replacing and moving
    words changes the signature.
    """
    docs = docs.withColumn("_words", F.split(text, f"{SPACE}+"))
    docs = docs.withColumn("_tokens", F.when(F.length(text) == 0, F.array().cast("array<string>"))
                           .when(F.exists("_words", _unspaced), F.flatten(F.transform("_words", _pieces)))
                           .otherwise(F.col("_words"))).drop("_words")
    packed = F.transform("_tokens", lambda token, i: _high(
        F.xxhash64(token, F.get("_tokens", i + 1))).bitwiseOR(i.cast("long")))
    docs = docs.withColumn("_sorted", F.sort_array(packed)).drop("_tokens")
    docs = docs.withColumn("_starts", F.filter(F.transform("_sorted", lambda kmer, i: F.when(
        (i == 0) | (_high(F.get("_sorted", i - 1)) != _high(kmer)), i)), lambda i: i.isNotNull()))

    def occurrences(start: Column, i: Column) -> Column:
        end = F.coalesce(F.get("_starts", i + 1), F.size("_sorted"))
        return F.transform(F.slice("_sorted", start + 1, end - start), lambda kmer, number: _high(
            F.xxhash64(_high(kmer), number)).bitwiseOR(_place(kmer)))

    docs = docs.withColumn("_kmers", F.sort_array(F.flatten(F.transform("_starts", occurrences))))
    docs = docs.drop("_sorted", "_starts")
    docs = docs.withColumn("_least", F.filter("_kmers", lambda kmer, i: (i < 2) | (
        _range(F.get("_kmers", i - 2)) != _range(kmer)))).drop("_kmers")

    def in_text_order(kmer: Column, i: Column) -> Column:
        other = F.get("_least", i + 1)
        both = (F.when(other.isNull() | (_range(other) != _range(kmer)), F.xxhash64(_high(kmer)))
                .when(_place(kmer) <= _place(other), F.xxhash64(_high(kmer), _high(other)))
                .otherwise(F.xxhash64(_high(other), _high(kmer))))
        first = (i == 0) | (_range(F.get("_least", i - 1)) != _range(kmer))
        return F.when(first, F.shiftleft(_range(kmer), HASH_BITS).bitwiseOR(
            both.bitwiseAND(F.lit((1 << HASH_BITS) - 1))).cast("int"))

    return docs.withColumn(name, F.filter(F.transform("_least", in_text_order),
                                          lambda value: value.isNotNull())).drop("_least")


def fingerprint(signature: Column) -> Column:
    """A signature as text: eight hexadecimal digits for each tuple."""
    return F.array_join(F.transform(signature, lambda v: F.lpad(F.right(F.hex(v), F.lit(8)), 8, "0")), "")


def likeness(left: Column, right: Column) -> Column:
    """Share of equal tuples among the hash ranges that either text fills; 1 for two empty ones."""
    def ranges(signature: Column) -> Column:
        return F.transform(signature, lambda v: F.shiftright(v, HASH_BITS))
    filled = F.size(F.array_union(ranges(left), ranges(right)))
    return F.when(filled == 0, 1.0).otherwise(F.size(F.array_intersect(left, right)) / filled)


def following_ids(keys: DataFrame) -> DataFrame:
    """For each distinct ``key`` the next larger one as ``next_key``; the first follows the last.

    The keys are sorted into ranges. Each range finds its own successors, and one row per range
    tells where the next range begins.
    """
    ranges = stored(keys.select("key").distinct().repartitionByRange("key")
                    .withColumn("part", F.spark_partition_id()), "id-ranges")
    starts = ranges.groupBy("part").agg(F.min("key").alias("start"))
    starts = starts.select(
        F.col("part").alias("of"),
        F.coalesce(F.lead("start").over(Window.orderBy("part")),
                   F.min("start").over(Window.partitionBy())).alias("next_start"))
    following = F.lead("key").over(Window.partitionBy("part").orderBy("key"))
    return (ranges.withColumn("following", following)
            .join(F.broadcast(starts), F.col("part") == F.col("of"))
            .select("key", F.coalesce("following", "next_start").alias("next_key")))


def edit_sensitivity(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited form of it, and tell how alike they are.

    In the edited text the last half of the code points (rounded down) is replaced by as many
    from the start of the next document by ``doc_id``, or all it has; the first document follows
    the last. Returns ``doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next, next_id, text_hash``. Null text is empty. A null id sorts before all others. Of
    rows that share an id the one with the least text hash is the next document of the row
    before, and rows that repeat both id and text each have the same result.

    Both sides of the join read one exchange of texts and signatures by id. For that they must
    use the same columns and keys, so ``text_hash`` is returned and the hashes are compared by
    an expression that does not become a join key.
    """
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.withColumn("key", F.coalesce("doc_id", F.lit(NO_ID))).withColumn(
        "tag", F.xxhash64("text"))
    tags = stored(rows.groupBy("key", "tag").count(), "id-tags")
    repeats = tags.filter(F.col("count") > 1)
    repeated = not repeats.isEmpty()
    if repeated:
        rows = rows.dropDuplicates(["key", "text"])
    first_tags = tags.groupBy("key").agg(F.min("tag").alias("tag"))
    following = following_ids(tags)
    following = following.join(
        first_tags.select(F.col("key").alias("next_key"), F.col("tag").alias("next_tag")),
        "next_key")
    signed = with_signature(rows, "text", "signature")
    n_chars = F.length("text")
    half = F.floor(n_chars / 2).cast("int")
    # Only the part that stays in the edited text travels to the next document.
    before = signed.join(following.hint("merge"), "key").select(
        "doc_id", "signature", "tag", "next_key", "next_tag", n_chars.alias("n_chars"),
        half.alias("half"), F.left(F.col("text"), n_chars - half).alias("start")).alias("before")
    pairs = before.join(
        signed.alias("after"), (F.col("before.next_key") == F.col("after.key"))
        & (F.col("before.next_tag").bitwiseXOR(F.col("after.tag")) == 0))
    edited = F.concat("before.start", F.left(F.col("after.text"), F.col("before.half")))
    pairs = pairs.select("before.doc_id", F.col("before.n_chars").cast("long").alias("n_chars"),
                         edited.alias("edited"), "before.signature",
                         F.col("after.signature").alias("after_signature"),
                         F.col("after.doc_id").alias("next_id"), F.col("before.tag").alias("text_hash"))
    result = with_signature(pairs, "edited", "edited_signature").select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("signature")).alias("fingerprint"),
        fingerprint(F.col("edited_signature")).alias("edited_fingerprint"),
        likeness(F.col("signature"), F.col("edited_signature")).alias("near_edited"),
        likeness(F.col("signature"), F.col("after_signature")).alias("near_next"), "next_id",
        "text_hash")
    if not repeated:
        return result
    repeats = repeats.select(F.col("key").alias("_key"), F.col("tag").alias("_tag"), "count")
    copies = F.array_repeat(F.lit(0), F.coalesce("count", F.lit(1)).cast("int"))
    return result.join(repeats, (F.coalesce("doc_id", F.lit(NO_ID)) == F.col("_key"))
                       & (F.col("text_hash") == F.col("_tag")), "left").select(
        *result.columns, F.explode(copies).alias("_copy")).drop("_copy")


def run_edit_sensitivity(spark: SparkSession, folder: str) -> DataFrame:
    return edit_sensitivity(spark.read.parquet(f"{folder}/documents.parquet"))

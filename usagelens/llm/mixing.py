"""Mix sources to target weights by weighted sampling without replacement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from usagelens.llm.storage import stored

WORD = r"[^\x20\x09-\x0D]+"
# Weights dealt to the sources in the order of their names, and repeated.
SOURCE_WEIGHTS = (5, 2, 1)
# Size of the mix, and of the most that one source may give, as shares of all their words.
MIX_SHARE, MOST_EPOCHS = 1.5, 2.0
# Documents of lowest and highest quality weigh this much in the sampling order.
LEAST_QUALITY, FULL_QUALITY = 0.5, 2.0
SYMBOLS = "|%$#&*<>{}=^~\\"
# Rows of a source that share one step of its word histogram, on average.
STEP_ROWS = 5_000


def quality_weight(text: Column) -> Column:
    """From full weight for plain prose down to the least where a tenth is symbols."""
    n_chars = F.greatest(F.length(text), F.lit(1))
    share = (n_chars - F.length(F.translate(text, SYMBOLS, ""))) / n_chars
    return F.greatest(F.lit(LEAST_QUALITY),
                      F.lit(FULL_QUALITY) - share * 10 * (FULL_QUALITY - LEAST_QUALITY))


def with_sampling_keys(docs: DataFrame, seed: int) -> DataFrame:
    """Add ``tag``, a hash of the row, and ``draw``: an exponential variate over the quality
    weight. Taking the smallest draws first samples without replacement by weight."""
    text = F.coalesce(F.col("text"), F.lit(""))
    uniform = (F.shiftrightunsigned("tag", 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return (docs.withColumn("tag", F.xxhash64("doc_id", text, F.lit(seed)))
            .withColumn("draw", -F.log(uniform) / quality_weight(text)))


def source_targets(sources: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS,
                   share: float = MIX_SHARE) -> DataFrame:
    """Add ``target`` words to (``source``, ``source_size``) rows.

    Shares follow the weights, but none exceeds ``MOST_EPOCHS`` times its source's size; the
    excess goes to the others by weight. In the order of limit over weight the limited sources
    come first, so running sums find the common level of the rest. There is one row per source
    here, whatever the number of documents.
    """
    everything = Window.partitionBy()
    earlier = (Window.orderBy("ratio", F.col("source").asc_nulls_last())
               .rowsBetween(Window.unboundedPreceding, -1))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          (place % len(weights) + 1).cast("int"))
    limited = (sources.withColumn("weight", weight)
               .withColumn("limit", F.col("source_size") * F.lit(MOST_EPOCHS))
               .withColumn("ratio", F.col("limit") / F.col("weight")))
    level = ((F.sum("source_size").over(everything) * F.lit(share)
              - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0)))
             / (F.sum("weight").over(everything)
                - F.coalesce(F.sum("weight").over(earlier), F.lit(0.0))))
    common = F.max(F.when(F.col("level") <= F.col("ratio"), F.col("level"))).over(everything)
    return (limited.withColumn("level", level).withColumn("common", common)
            .withColumn("target", F.when(F.col("common").isNull(), F.col("limit"))
                        .otherwise(F.least("limit", F.col("weight") * F.col("common"))))
            .select("source", "source_size", "n_rows", "target"))


def _per_source(rows: DataFrame, facts: DataFrame) -> DataFrame:
    """Attach one-row-per-source ``facts`` (a few values per source, so they are broadcast)."""
    facts = facts.withColumnRenamed("source", "fact_source")
    return (rows.join(F.broadcast(facts), F.col("source").eqNullSafe(F.col("fact_source")), "left")
            .drop("fact_source"))


def _before_cut() -> Column:
    """Whether a row comes before its source's cut in sampling order."""
    return F.coalesce((F.col("draw") < F.col("cut_draw"))
                      | ((F.col("draw") == F.col("cut_draw")) & (F.col("tag") < F.col("cut_tag"))),
                      F.lit(False))


def mix_plan(sized: DataFrame, weights: Sequence[int] = SOURCE_WEIGHTS,
             share: float = MIX_SHARE) -> DataFrame:
    """What the mix takes of each source, one row per source: ``epochs`` whole passes, then the
    documents before (``cut_draw``, ``cut_tag``) in sampling order, then ``closing_tag``.

    ``sized`` has ``source, size, draw, tag``. Words are first summed over steps of the draws,
    so only the one step that holds a source's cut is sorted, however large the source is.
    The closing document is the one whose size comes nearest to the words still missing.
    """
    sources = source_targets(
        sized.groupBy("source").agg(F.sum("size").alias("source_size"),
                                    F.count(F.lit(1)).alias("n_rows")), weights, share)
    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0)).cast("long")
    sources = stored(sources.withColumn("epochs", epochs).withColumn(
        "rest", F.col("target") - F.col("epochs") * F.col("source_size")), "mix-sources")
    step = F.floor((1 - F.exp(-F.col("draw") * LEAST_QUALITY))
                   * F.ceil(F.col("n_rows") / STEP_ROWS)).cast("long")
    stepped = (_per_source(sized, sources.select("source", "n_rows", "rest"))
               .withColumn("step", step).drop("n_rows"))
    words = (stepped.groupBy("source", "step", "rest").agg(F.sum("size").alias("words"))
             .withColumn("until", F.sum("words").over(
                 Window.partitionBy("source").orderBy("step"))))
    cut_steps = (words.withColumn("before", F.col("until") - F.col("words"))
                 .filter((F.col("until") > F.col("rest")) & (F.col("before") <= F.col("rest")))
                 .select("source", F.col("step").alias("cut_step"), "before"))
    until = F.col("before") + F.sum("size").over(
        Window.partitionBy("source").orderBy("draw", "tag"))
    fits = F.col("until") <= F.col("rest")
    cuts = (_per_source(stepped, cut_steps).filter(F.col("step") == F.col("cut_step"))
            .withColumn("until", until).groupBy("source", "before", "rest")
            .agg(F.min(F.when(~fits, F.struct("draw", "tag"))).alias("cut"),
                 F.max(F.when(fits, F.col("until"))).alias("filled"))
            .select("source", F.col("cut.draw").alias("cut_draw"), F.col("cut.tag").alias("cut_tag"),
                    (F.col("rest") - F.coalesce("filled", "before")).alias("missing")))
    cuts = stored(cuts, "mix-cuts")
    error = F.abs(F.col("size") - F.col("missing"))
    closing = (_per_source(stepped, cuts).filter((error < F.col("missing")) & ~_before_cut())
               .groupBy("source").agg(F.min(F.struct(error.alias("error"), "draw", "tag"))
                                      .alias("closing"))
               .select("source", F.col("closing.tag").alias("closing_tag")))
    plan = _per_source(_per_source(sources, cuts), closing)
    return stored(plan.select("source", "source_size", "target", "epochs", "cut_draw", "cut_tag",
                              "closing_tag"), "mix-plan")


def with_copies(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add the plan's columns and ``copies``, the number of times that the mix takes each row."""
    last_pass = _before_cut() | F.coalesce(F.col("tag") == F.col("closing_tag"), F.lit(False))
    return (_per_source(rows, plan)
            .withColumn("copies", F.col("epochs") + last_pass.cast("long")))


def sized_rows(docs: DataFrame, seed: int) -> DataFrame:
    """Id, source, size in words and sampling key of each document, stored for several passes."""
    size = F.regexp_count(F.coalesce(F.col("text"), F.lit("")), F.lit(WORD)).cast("long")
    return stored(with_sampling_keys(docs.select("doc_id", "source", "text"), seed)
                  .select("doc_id", "source", size.alias("size"), "draw", "tag"), "mix-sizes")


def mix_report(docs: DataFrame, seed: int = 0) -> DataFrame:
    """Words that the mix takes of every document.

    Returns ``doc_id, size, source_size, target, taken, source, copies``. Null text has no
    words; null sources form one source, named last. A document is taken whole or not at all in
    each pass, at most twice. Exact repeats of a row are taken or left together. The same rows
    and seed give the same mix.
    """
    rows = sized_rows(docs, seed)
    return with_copies(rows, mix_plan(rows)).select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        "source", "copies")


def mixed_documents(docs: DataFrame, seed: int = 0) -> DataFrame:
    """The mix itself: the rows of ``docs``, each as often as the mix takes it."""
    plan = mix_plan(sized_rows(docs, seed))
    # The user's columns travel as one, so that none of them meets a column of the plan.
    whole = F.struct(*[F.col(f"`{name}`") for name in docs.columns]).alias("document")
    keyed = with_sampling_keys(docs.select("doc_id", "source", "text", whole), seed)
    return (with_copies(keyed, plan).filter(F.col("copies") > 0)
            .select("document", F.explode(F.sequence(F.lit(1), F.col("copies").cast("int"))))
            .select(*[F.col(f"document.`{name}`").alias(name) for name in docs.columns]))


def run_mix_report(spark: SparkSession, folder: str) -> DataFrame:
    return mix_report(spark.read.parquet(f"{folder}/documents.parquet"))

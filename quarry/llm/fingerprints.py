"""Document fingerprints that tell how far two versions of a text differ: invertible Bloom lookup tables.

A text's paragraphs are hashed, and each digest is added to three cells of a small table.  Tables
subtract cell by cell: digests that both texts share cancel out, and what is left are the
differing ones.  A cell that holds a single digest gives it away; taking it out of its other
cells uncovers the next, until the table is empty.  If it does not empty, more digests differ than it
can hold, and a table of twice the size is tried.

All of this is written as DataFrame expressions; a document never leaves the row it is in.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from quarry.llm.staging import body, documents, shuffle_partitions

#: Longer paragraphs are cut into pieces of so many characters.
PIECE = 128
#: Cells in each of the three parts of the smallest table.
SMALLEST = 4
#: Digests that one table of a long text is meant to hold.
LOAD = 6
QUANTILES = 256


def paragraph_digests(text: Column) -> Column:
    """The distinct digests of a text's paragraphs, empty for an empty text."""
    pieces = F.regexp_extract_all(text, F.lit(f"[^\\n]{{1,{PIECE}}}"), 0)
    return F.array_distinct(F.transform(pieces, lambda piece: F.xxhash64(piece)))


def _held(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often the expression names it."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _entry(n: Column, key: Column, check: Column, part: Column) -> Column:
    """A digest with its cell in each of the three parts of ``part`` cells (a power of two)."""
    return F.struct(n.alias("n"), key.alias("key"), check.alias("check"), *[
        (j * part + F.shiftrightunsigned(key, 13 * j).bitwiseAND(part - 1)).alias(f"place{j}") for j in range(3)])


def _lies_in(entry: Column, place: Column) -> Column:
    return (entry["place0"] == place) | (entry["place1"] == place) | (entry["place2"] == place)


def _with(cell: Column, entry: Column, sign: int) -> Column:
    return F.struct((cell["n"] + entry["n"] if sign > 0 else cell["n"] - entry["n"]).alias("n"),
                    cell["key"].bitwiseXOR(entry["key"]).alias("key"), cell["check"].bitwiseXOR(entry["check"]).alias("check"))


def lookup_table(digests: Column, part: Column) -> Column:
    """The cells of a table: how many digests each holds (n), and the exclusive or of them (key) and of their hashes (check)."""
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    empty = F.struct(none.alias("n"), none.alias("key"), none.alias("check"))
    return _held(F.transform(digests, lambda d: _entry(one, d, F.xxhash64(d), part)), lambda entries: F.transform(
        F.sequence(none, 3 * part - 1), lambda place: F.aggregate(
            entries, empty, lambda cell, entry: F.when(_lies_in(entry, place), _with(cell, entry, 1)).otherwise(cell))))


def _peeled(table: Column, part: Column) -> Column:
    """How many digests the table of a difference held, or -1 if it can't be emptied."""
    def single(cell: Column) -> Column:
        return (F.abs(cell["n"]) == 1) & (cell["check"] == F.xxhash64(cell["key"]))

    def without(state: Column, cell: Column) -> Column:
        return _held(_entry(cell["n"], cell["key"], cell["check"], part), lambda entry: F.struct(
            F.transform(state["cells"], lambda c, i: F.when(_lies_in(entry, i), _with(c, entry, -1)).otherwise(c)).alias("cells"),
            (state["found"] + 1).alias("found"), F.lit(False).alias("stuck")))

    def step(state: Column, _: Column) -> Column:
        return F.when(state["stuck"], state).otherwise(_held(
            F.filter(state["cells"], single), lambda singles: F.when(F.size(singles) > 0, without(state, F.element_at(singles, 1)))
            .otherwise(F.struct(state["cells"].alias("cells"), state["found"].alias("found"), F.lit(True).alias("stuck")))))

    start = F.struct(table.alias("cells"), F.lit(0).alias("found"), F.lit(False).alias("stuck"))
    return F.aggregate(F.sequence(F.lit(0).cast("long"), 3 * part), start, step, lambda s: F.when(
        F.exists(s["cells"], lambda c: (c["n"] != 0) | (c["key"] != 0)), F.lit(-1)).otherwise(s["found"]))


def differing_digests(first: Column, second: Column) -> Column:
    """How many digests are in one array only, recovered from the difference of lookup tables.

    Long arrays are dealt over tables of about ``LOAD`` digests by the digest's upper bits, in two
    steps, so the work stays near the length of the arrays.
    """
    parts = F.array(*[F.lit(SMALLEST << k).cast("long") for k in range(12)])

    def recovered(pair: Column) -> Column:
        def attempt(found: Column, part: Column) -> Column:
            difference = F.zip_with(lookup_table(pair["a"], part), lookup_table(pair["b"], part), lambda a, b: _with(a, b, -1))
            return F.when(found >= 0, found).otherwise(_peeled(difference, part))

        return F.aggregate(parts, F.lit(-1), attempt)

    def dealt(pair: Column, number: Column, share) -> Column:
        return F.transform(F.sequence(F.lit(0).cast("long"), number - 1), lambda k: F.struct(
            F.filter(pair["a"], lambda d: share(d) == k).alias("a"), F.filter(pair["b"], lambda d: share(d) == k).alias("b")))

    def total(number: Column) -> Column:
        whole = F.struct(first.alias("a"), second.alias("b"))
        return F.aggregate(dealt(whole, number, lambda d: F.shiftrightunsigned(d, 40) % number), F.lit(0), lambda sum_, group: sum_ + F.aggregate(
            dealt(group, number, lambda d: F.shiftrightunsigned(d, 52) % number), F.lit(0), lambda sub, pair: sub + recovered(pair)))

    tables = (F.size(first) + F.size(second)) / LOAD
    return _held(F.greatest(F.ceil(F.sqrt(tables)), F.lit(1)).cast("long"), total)


def likeness(first: Column, second: Column) -> Column:
    """Share of the paragraphs of both texts that they have in common, from 0 to 1; 1 for two texts without any."""
    both, differ = F.size(first) + F.size(second), differing_digests(first, second)
    return F.when(both == 0, F.lit(1.0)).otherwise((both - differ) / (both + differ))


def fingerprint(digests: Column) -> Column:
    """The text's smallest lookup table in hexadecimal, with the number of digests before it."""
    cells = lookup_table(digests, F.lit(SMALLEST).cast("long"))
    return F.concat_ws("-", F.hex(F.size(digests)), F.array_join(
        F.transform(cells, lambda c: F.concat_ws(".", F.hex(c["n"]), F.hex(c["key"]), F.hex(c["check"]))), "-"))


def with_next(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text``, ``digests`` and those of the next document by (doc_id, text), after the last the first.

    Documents are sorted within slices of the id range.  The first document of each slice
    is also sent to the slice before it, where it follows the last one.
    """
    spark = docs.sparkSession
    slices = shuffle_partitions(spark)
    shares = [k / min(slices, QUANTILES) for k in range(min(slices, QUANTILES) + 1)]
    bounds = docs.agg(F.percentile_approx("doc_id", shares, 10_000)).first()[0] or [0]
    finer = -(-slices // QUANTILES)
    at = F.size(F.filter(F.array(*map(F.lit, bounds)), lambda b: b <= F.col("doc_id")))
    low, high = (F.element_at(F.array(*map(F.lit, bounds)), F.greatest(F.least(at + k, F.lit(len(bounds))), F.lit(1))) for k in (0, 1))
    inside = F.floor((F.col("doc_id") - low) * finer / F.greatest(high - low, F.lit(1)))
    number = F.when(F.col("doc_id").isNull(), F.lit(0)).otherwise(at * finer + F.least(F.greatest(inside, F.lit(0)), F.lit(finer - 1)))
    key = F.struct(F.col("doc_id").isNotNull().alias("known"), F.coalesce("doc_id", F.lit(0)).alias("id"))
    placed = docs.select("doc_id", body().alias("text"), number.cast("long").alias("slice"), key.alias("key"))

    firsts = sorted((r["slice"], r["key"]["known"], r["key"]["id"]) for r in placed.groupBy("slice").agg(F.min("key").alias("key")).collect())
    guests = spark.createDataFrame([(firsts[k - 1][0], (known, i)) for k, (_, known, i) in enumerate(firsts)],
                                   "before long, key struct<known boolean, id long>")
    guests = placed.join(F.broadcast(guests), "key").select(  # one id for each slice
        "doc_id", "text", F.col("before").alias("slice"), "key", F.lit(True).alias("guest"))
    everyone = placed.withColumn("guest", F.lit(False)).union(guests).withColumn("digests", paragraph_digests(F.col("text")))
    order = Window.partitionBy("slice").orderBy("guest", "key", "text")
    return (everyone.withColumn("next_text", F.lead("text").over(order)).withColumn("next_digests", F.lead("digests").over(order))
            .where("not guest").select("doc_id", "text", "digests", "next_text", "next_digests"))


def fingerprint_drift(docs: DataFrame) -> DataFrame:
    """Fingerprint every text and an edited version of it, and compare them.

    The edited text has its last quarter replaced by the beginning of the next document.  A null text
    counts as empty; null ids come first; rows that repeat follow each other; other columns are not
    read, and an empty table gives an empty result.
    """
    n_chars = F.length("text")
    cut = F.floor(n_chars / 4).cast("int")
    edited = F.concat(F.substring(F.col("text"), F.lit(1), n_chars - cut), F.substring(F.col("next_text"), F.lit(1), cut))
    return (with_next(docs).withColumn("edited", edited).withColumn("edited_digests", paragraph_digests(F.col("edited")))
            .select("doc_id", n_chars.cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"),
                    fingerprint(F.col("digests")).alias("fingerprint"), fingerprint(F.col("edited_digests")).alias("edited_fingerprint"),
                    likeness(F.col("digests"), F.col("edited_digests")).alias("near_edited"),
                    likeness(F.col("digests"), F.col("next_digests")).alias("near_next")))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """How far every document's fingerprint moves when a quarter of the text is replaced."""
    return fingerprint_drift(documents(spark, folder))

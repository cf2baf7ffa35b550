"""Cleaning and feature preparation: fills, recodes, encoders, scalers, number words, tensors.

Fitted state (levels, minima and maxima, means and deviations) is one aggregate
whose result is model-sized; applying it is a column expression, so fitted state
can be reused on rows it never saw.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.ordering import global_position

# number words: units, teens and tens, as written in English
UNITS = ["zero", "one", "two", "three", "four", "five", "six", "seven", "eight", "nine"]
TEENS = ["ten", "eleven", "twelve", "thirteen", "fourteen", "fifteen", "sixteen", "seventeen", "eighteen",
         "nineteen"]
TENS = ["", "", "twenty", "thirty", "forty", "fifty", "sixty", "seventy", "eighty", "ninety"]


def fill(df: DataFrame, values: dict) -> DataFrame:
    """Replace NULLs column by column with constants (0, a word, ...)."""
    return df.fillna(values)


def drop_missing(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    return df.dropna(subset=cols)


def recode(df: DataFrame, col: str, mapping: dict, otherwise_keep: bool = True) -> DataFrame:
    """Map values to new ones (for example Yes/No to 1/0); unmapped values are kept or become NULL."""
    expr = None
    for k, v in mapping.items():
        cond = F.col(col) == F.lit(k)
        expr = F.when(cond, F.lit(v)) if expr is None else expr.when(cond, F.lit(v))
    if expr is None:
        return df
    return df.withColumn(col, expr.otherwise(F.col(col)) if otherwise_keep else expr)


def impute(df: DataFrame, cols: list[str], how: str = "mean", floor: bool = False) -> DataFrame:
    """Fill NULLs with the mean or the interpolated median of the known values, optionally floored."""
    from quarry.operators.profile import exact_quantiles
    fills = {}
    for c in cols:
        if how == "median":
            v = exact_quantiles(df, c, {"median": 0.5}).first()["q"]
        else:
            v = df.agg(F.avg(c)).first()[0]
        fills[c] = float(int(v // 1)) if floor and v is not None else v
    return df.fillna(fills)


def label_codes(df: DataFrame, cols: list[str]) -> dict[str, list]:
    """Sorted distinct levels of each column (the fitted state of a label encoder)."""
    row = df.agg(*[F.array_sort(F.collect_set(F.col(c).cast("string"))).alias(c) for c in cols]).first()
    return {c: list(row[c]) for c in cols}


def label_encode(df: DataFrame, cols: list[str], levels: dict[str, list] | None = None) -> DataFrame:
    """Replace each level by its 0-based position among the sorted levels; unseen levels give NULL."""
    levels = levels or label_codes(df, cols)
    out = df
    for c in cols:
        mapping = F.create_map(*[x for i, lv in enumerate(levels[c]) for x in (F.lit(lv), F.lit(i))])
        out = out.withColumn(c, mapping[F.col(c).cast("string")])
    return out


def add_level_codes(df: DataFrame, cols: list[str]) -> DataFrame:
    """Add ``<col>_code``: the 0-based position of a text among the column's sorted distinct texts.

    Unlike ``label_encode`` it numbers the levels on the executors, so a column may have any number of them.
    """
    for c in cols:
        levels = global_position(df.select(c).distinct(), [c], name="_q_place")
        df = df.join(levels.select(c, (F.col("_q_place") - 1).cast("int").alias(f"{c}_code")), c)
    return df


def one_hot(df: DataFrame, cols: list[str], drop: str | dict | None = None, prefix_sep: str = "_",
            levels: dict[str, list] | None = None) -> DataFrame:
    """Named 0/1 indicator columns per level; ``drop='first'`` or {col: level} drops a baseline."""
    levels = levels or label_codes(df, cols)
    out = df
    for c in cols:
        lv = list(levels[c])
        if drop == "first":
            lv = lv[1:]
        elif isinstance(drop, dict) and c in drop:
            lv = [x for x in lv if x != drop[c]]
        out = out.withColumns({f"{c}{prefix_sep}{x}": (F.col(c).cast("string") == F.lit(x)).cast("int") for x in lv})
        out = out.drop(c)
    return out


@dataclass
class MinMax:
    lo: dict
    hi: dict

    def transform(self, df: DataFrame) -> DataFrame:
        """(v - min) / (max - min); a constant column maps to 0."""
        return df.withColumns({c: (F.col(c) - F.lit(self.lo[c])) / F.lit(self.hi[c] - self.lo[c])
                               if self.hi[c] > self.lo[c] else F.lit(0.0) for c in self.lo})

    def inverse(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: F.col(c) * F.lit(self.hi[c] - self.lo[c]) + F.lit(self.lo[c]) for c in self.lo})


def fit_minmax(df: DataFrame, cols: list[str]) -> MinMax:
    r = df.agg(*[F.min(c).alias(f"lo_{c}") for c in cols], *[F.max(c).alias(f"hi_{c}") for c in cols]).first()
    return MinMax({c: float(r[f"lo_{c}"]) for c in cols}, {c: float(r[f"hi_{c}"]) for c in cols})


def standardize(df: DataFrame, cols: list[str], ddof: int = 0) -> DataFrame:
    """Centre and divide by the population (ddof 0) or sample (ddof 1) standard deviation."""
    sd = F.stddev_pop if ddof == 0 else F.stddev_samp
    r = df.agg(*[F.avg(c).alias(f"m_{c}") for c in cols], *[sd(c).alias(f"s_{c}") for c in cols]).first()
    return df.withColumns({c: (F.col(c) - F.lit(r[f"m_{c}"])) / F.lit(r[f"s_{c}"]) for c in cols
                           if r[f"s_{c}"]})


def number_word_table(spark: SparkSession) -> DataFrame:
    """Every number 0-999 with its English words, generated from the unit, teen and ten words."""
    def words(n: int) -> str:
        if n < 10:
            return UNITS[n]
        if n < 20:
            return TEENS[n - 10]
        if n < 100:
            return TENS[n // 10] + ("" if n % 10 == 0 else " " + UNITS[n % 10])
        rest = n % 100
        return UNITS[n // 100] + " hundred" + ("" if rest == 0 else " " + words(rest))
    return spark.createDataFrame([(words(n), n) for n in range(1000)], "words string, number int")


def words_to_int(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """Number words (lower-cased, hyphens as spaces, without "and") to integers by a broadcast lookup of 1000 rows."""
    table = number_word_table(df.sparkSession)
    key = F.trim(F.regexp_replace(F.lower(F.col(col)), r"(-|\s|\band\b)+", " "))
    out = df.withColumn("_q_words", key).join(F.broadcast(table), F.col("_q_words") == F.col("words"), "left")
    return out.drop("_q_words", "words").withColumnRenamed("number", name or f"{col}_number")


def prepare_tensor(arr: Column, scale: float = 255.0) -> Column:
    """Flatten a nested pixel array row-major and divide by ``scale``."""
    return F.transform(F.flatten(arr), lambda x: x / F.lit(scale))


def argmax_label(scores: Column) -> Column:
    """Index of the first maximum of a score array (0-based)."""
    return (F.array_position(scores, F.array_max(scores)) - 1).cast("int")


def threshold_label(p: Column, threshold: float = 0.5) -> Column:
    """1 when the probability is strictly above the threshold."""
    return (p > F.lit(threshold)).cast("int")

"""Document-term counts and a multinomial naive Bayes text classifier, plus prediction metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.text import tokens
from quarry.sources.tables import read_table


def term_counts(documents: DataFrame) -> DataFrame:
    """(doc_id, term, n): lower-cased tokens of two or more word characters, counted per document."""
    toks = documents.filter(F.col("text").isNotNull()).select("doc_id", F.explode(tokens("text")).alias("term"))
    return toks.groupBy("doc_id", "term").agg(F.count(F.lit(1)).alias("n"))


def document_term_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The document-term matrix in long form over every document's whole text."""
    return term_counts(read_table(spark, folder, "documents"))


DOCUMENT_TERM_COUNTS_SQL = """
SELECT doc_id, term, count(*) AS n FROM (
  SELECT doc_id, unnest(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}')) AS term FROM documents
  WHERE text IS NOT NULL)
GROUP BY doc_id, term
"""


def multinomial_nb(counts: DataFrame, labels: DataFrame, label: str, is_test: Column) -> DataFrame:
    """Laplace-smoothed multinomial naive Bayes on term counts; returns test rows with the posterior.

    Training term counts per class are one grouped aggregate; the vocabulary size
    and class totals are scalars; each test document's log posterior is a join of
    its terms to the (term, class) table and a grouped sum.
    """
    docs = labels.withColumn("_test", is_test)
    train_docs = docs.filter(~F.col("_test")).select("doc_id", F.col(label).alias("c"))
    test_docs = docs.filter(F.col("_test")).select("doc_id", F.col(label).alias("truth"))
    train = counts.join(train_docs, "doc_id")
    vocab = train.select("term").distinct()
    v = vocab.count()
    per_class = train.groupBy("term", "c").agg(F.sum("n").alias("tc"))
    totals = {r["c"]: r["t"] for r in train.groupBy("c").agg(F.sum("n").alias("t")).collect()}
    priors = {r["c"]: r["k"] for r in train_docs.groupBy("c").agg(F.count(F.lit(1)).alias("k")).collect()}
    n_docs = sum(priors.values())
    classes = sorted(priors)
    wide = per_class.groupBy("term").pivot("c", classes).agg(F.first("tc")).fillna(0)
    logp = wide.select("term", *[F.log((F.col(str(c)) + 1) / F.lit(float(totals[c] + v))).alias(f"lp{c}")
                                 for c in classes])
    test_terms = counts.join(test_docs.select("doc_id"), "doc_id").join(logp, "term", "inner")
    sums = test_terms.groupBy("doc_id").agg(*[F.sum(F.col("n") * F.col(f"lp{c}")).alias(f"s{c}") for c in classes])
    out = test_docs.join(sums, "doc_id", "left").fillna(0.0, subset=[f"s{c}" for c in classes])
    import math
    score = {c: F.col(f"s{c}") + F.lit(math.log(priors[c] / n_docs)) for c in classes}
    return out.select("doc_id", "truth", *[score[c].alias(f"post{c}") for c in classes])


def text_toxicity_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Naive Bayes on raw labelled text: documents with doc_id mod 5 = 0 are predicted."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(F.col("toxic").isNotNull())
    usable = docs.filter(F.col("text").isNotNull()).select("doc_id").join(labels.select("doc_id", "toxic"), "doc_id")
    counts = term_counts(docs.join(usable.select("doc_id"), "doc_id", "left_semi"))
    post = multinomial_nb(counts, usable, "toxic", F.pmod(F.col("doc_id"), F.lit(5)) == 0)
    a, b = F.col("post0"), F.col("post1")
    p1 = F.lit(1.0) / (F.lit(1.0) + F.exp(a - b))
    return post.select("doc_id", F.col("truth").cast("int").alias("toxic"),
                       F.when(b > a, F.lit(1)).otherwise(F.lit(0)).alias("predicted"), p1.alias("p_toxic"))


TEXT_TOXICITY_CLASSIFIER_SQL = r"""
WITH d AS (SELECT d.doc_id, d.text, l.toxic FROM documents d JOIN labels l USING (doc_id)
           WHERE l.toxic IS NOT NULL AND d.text IS NOT NULL),
t AS (SELECT doc_id, toxic, unnest(regexp_extract_all(lower(text), '[\p{L}\p{N}_]{2,}')) AS term FROM d),
c AS (SELECT doc_id, toxic, term, count(*) AS n FROM t GROUP BY ALL),
tr AS (SELECT * FROM c WHERE doc_id % 5 <> 0),
vs AS (SELECT count(DISTINCT term) AS v FROM tr),
tot AS (SELECT toxic, sum(n) AS total FROM tr GROUP BY toxic),
pri AS (SELECT toxic, count(*) AS k FROM d WHERE doc_id % 5 <> 0 GROUP BY toxic),
tc AS (SELECT term, toxic, sum(n) AS tc FROM tr GROUP BY ALL),
lp AS (SELECT v.term, p.toxic, ln((coalesce(tc.tc, 0) + 1) / (tot.total + vs.v)) AS lp
       FROM (SELECT DISTINCT term FROM tr) v CROSS JOIN pri p JOIN tot ON tot.toxic = p.toxic CROSS JOIN vs
       LEFT JOIN tc ON tc.term = v.term AND tc.toxic = p.toxic),
s AS (SELECT q.doc_id, p.toxic AS cls,
             ln(p.k / (SELECT sum(k) FROM pri)) + coalesce((SELECT sum(c.n * lp.lp) FROM c JOIN lp ON lp.term = c.term
                                                           AND lp.toxic = p.toxic WHERE c.doc_id = q.doc_id), 0) AS s
      FROM (SELECT doc_id FROM d WHERE doc_id % 5 = 0) q CROSS JOIN pri p),
w AS (SELECT doc_id, max(s) FILTER (WHERE cls = 0) AS s0, max(s) FILTER (WHERE cls = 1) AS s1 FROM s GROUP BY doc_id)
SELECT w.doc_id, CAST(d.toxic AS INTEGER) AS toxic, CASE WHEN s1 > s0 THEN 1 ELSE 0 END AS predicted,
       1 / (1 + exp(s0 - s1)) AS p_toxic
FROM w JOIN d USING (doc_id)
"""


def binary_metrics(df: DataFrame, y: str, p: str, threshold: float = 0.5) -> DataFrame:
    """Accuracy, precision, recall, F1 (class 1), clipped log loss, MAE and MSE in one aggregate."""
    yc, pc = F.col(y).cast("double"), F.col(p).cast("double")
    pred = (pc > F.lit(threshold)).cast("double")
    q = F.least(F.greatest(pc, F.lit(1e-15)), F.lit(1 - 1e-15))
    r = df.agg(F.count(F.lit(1)).alias("n"), F.avg((pred == yc).cast("double")).alias("accuracy"),
               F.sum(pred * yc).alias("tp"), F.sum(pred * (1 - yc)).alias("fp"), F.sum((1 - pred) * yc).alias("fn"),
               F.avg(-(yc * F.log(q) + (1 - yc) * F.log(1 - q))).alias("log_loss"),
               F.avg(F.abs(yc - pc)).alias("mae"), F.avg((yc - pc) ** 2).alias("mse"))
    prec = F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fp")), F.lit(0.0))
    rec = F.coalesce(F.try_divide("tp", F.col("tp") + F.col("fn")), F.lit(0.0))
    f1 = F.coalesce(F.try_divide(2 * prec * rec, prec + rec), F.lit(0.0))
    return r.select("n", "accuracy", prec.alias("precision"), rec.alias("recall"), f1.alias("f1"), "log_loss",
                    "mae", "mse")


def classification_report(df: DataFrame, y: str, pred: str, classes: list[int]) -> DataFrame:
    """Per-class confusion cells, precision, recall, F1 and support, then macro and weighted averages."""
    yc, pc = F.col(y).cast("int"), F.col(pred).cast("int")
    aggs = [F.count(F.lit(1)).alias("n")]
    for c in classes:
        aggs += [F.count_if((pc == c) & (yc == c)).alias(f"tp{c}"), F.count_if((pc == c) & (yc != c)).alias(f"fp{c}"),
                 F.count_if((pc != c) & (yc == c)).alias(f"fn{c}"), F.count_if(yc == c).alias(f"s{c}")]
    r = df.agg(*aggs).first()
    rows = []
    for c in classes:
        tp, fp, fn, s = r[f"tp{c}"], r[f"fp{c}"], r[f"fn{c}"], r[f"s{c}"]
        p = tp / (tp + fp) if tp + fp else 0.0
        rc = tp / (tp + fn) if tp + fn else 0.0
        f1 = 2 * p * rc / (p + rc) if p + rc else 0.0
        rows.append((str(c), tp, fp, fn, p, rc, f1, s))
    n = r["n"]
    macro = [sum(x[i] for x in rows) / len(rows) for i in (4, 5, 6)]
    weighted = [sum(x[i] * x[7] for x in rows) / n if n else 0.0 for i in (4, 5, 6)]
    rows.append(("macro avg", None, None, None, *macro, n))
    rows.append(("weighted avg", None, None, None, *weighted, n))
    return df.sparkSession.createDataFrame(rows, "class_name string, tp bigint, fp bigint, fn bigint, "
                                                 "precision double, recall double, f1 double, support bigint")

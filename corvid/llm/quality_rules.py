"""Quality rules learned as a decision list over text statistics.

Each document is measured once: words, characters, symbols, repeated lines and repeated three-word
windows. Documents that fail fixed limits are dropped. From the statistics of labelled documents,
sequential covering then grows one conjunction of thresholds after another that singles out bad
documents, prunes each on documents it wasn't grown on, and stops when none is reliable. The list is
an ordered CASE expression over the statistics, so applying it costs nothing but arithmetic.

Everything runs as DataFrame operations; the program that calls them sees only counts per statistic
and threshold."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corvid.llm.common import WORD, keep, row_hash_split
from corvid.session import read_table

# Shares of a text that rules may test, as expressions over the statistics. Empty texts have 0.
SHARES = {
    "characters_per_word": "word_chars / greatest(n_words, 1)",
    "symbols_per_character": "n_symbols / greatest(word_chars, 1)",
    "marks_per_word": "n_marks / greatest(n_words, 1)",
    "capitals_per_character": "n_capitals / greatest(word_chars, 1)",
    "digits_per_character": "n_digits / greatest(word_chars, 1)",
    "repeated_lines": "n_dup_lines / greatest(n_lines, 1)",
    "repeated_words": "n_repeat_words / greatest(n_words, 1)",
}
THRESHOLDS = 24         # candidate thresholds per share, at even quantiles of the labelled documents
MOST_CONDITIONS = 3
MOST_RULES = 12
LEAST_PRECISION = 0.85  # of a rule on the documents kept for pruning
LEAST_COVERED = 3


def characters(text: Column, which: str) -> Column:
    """How many characters of the regular-expression class ``which`` the text has."""
    return F.regexp_count(text, F.lit(f"[{which}]"))


def text_statistics(docs: DataFrame) -> DataFrame:
    """doc_id and the statistics of every row of ``docs`` (doc_id, text); a null text has zeros.

    Repeated words are found inside the row: its three-word windows, hashed and sorted with their
    positions, put equal windows side by side, so the work grows as n log n with the text. The
    generators between the steps keep the optimizer from merging them and computing an array anew
    for each of its elements."""
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(WORD))
    return (docs.select(
                "doc_id", characters(text, "#*$%&|<>").alias("n_symbols"),
                characters(text, ".,;:!?").alias("n_marks"), characters(text, r"\p{Lu}").alias("n_capitals"),
                characters(text, "0-9").alias("n_digits"),
                F.explode(F.array(F.struct(lines.alias("lines"),
                                           F.regexp_extract_all(text, F.lit(f"({WORD})"), F.lit(1)).alias("words")))).alias("t"))
            .select("*", F.size("t.lines").alias("n_lines"), F.size("t.words").alias("n_words"),
                    F.length(F.array_join("t.words", "")).alias("word_chars"),
                    F.size(F.array_distinct("t.lines")).alias("distinct_lines"), F.explode(F.array("t.words")).alias("w"))
            .drop("t")
            .withColumn("windows", F.expr(
                "explode(array(sort_array(transform(sequence(1, greatest(n_words - 2, 1)),"
                " i -> struct(xxhash64(try_element_at(w, i), try_element_at(w, i + 1), try_element_at(w, i + 2)) AS h,"
                " i AS at)))))"))
            .drop("w")
            .withColumn("repeated", F.expr(
                "explode(array(array_distinct(flatten(transform(filter(windows, (x, i) ->"
                " x.h <=> get(windows, i - 1).h OR x.h <=> get(windows, i + 1).h),"
                " x -> array(x.at, x.at + 1, x.at + 2))))))"))
            .select("doc_id", *[F.col(c).cast("long").alias(c) for c in (
                "n_words", "word_chars", "n_symbols", "n_marks", "n_capitals", "n_digits", "n_lines")],
                (F.col("n_lines") - F.col("distinct_lines")).cast("long").alias("n_dup_lines"),
                F.size("repeated").cast("long").alias("n_repeat_words")))


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def sql(self) -> str:
        return f"{SHARES[self.share]} {'>' if self.above else '<='} {self.threshold!r}D"


Rule = tuple[Condition, ...]


def rule_sql(rule: Rule) -> str:
    return " AND ".join(f"({c.sql()})" for c in rule)


def _gain(bad: int, good: int, bad_before: int, good_before: int) -> float:
    """How much surer of bad documents the covered rows are than before, times the bad ones kept."""
    from math import log2

    return bad * (log2(bad / (bad + good)) - log2(bad_before / (bad_before + good_before))) if bad else 0.0


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    """Add the condition of most gain until the rule covers no good document or none gains. Each step
    is one aggregation of ``rows`` to counts per share and bin."""
    rule: Rule = ()
    names = list(thresholds)
    while len(rule) < MOST_CONDITIONS:
        covered = rows.where(rule_sql(rule) or "true")
        counts = {(r.share, r.bin): (r.bad, r.good) for r in covered
                  .select("bad", F.posexplode(F.array(*[F.col(f"bin_{s}") for s in names])).alias("share", "bin"))
                  .groupBy("share", "bin").agg(F.sum("bad").alias("bad"), F.sum(1 - F.col("bad")).alias("good")).collect()}
        all_bad, all_good = (sum(v[i] for (s, _), v in counts.items() if s == 0) for i in (0, 1))
        if not all_bad or not all_good:
            break
        best, most = None, 0.0
        for i, name in enumerate(names):
            bad = good = 0
            for b, threshold in enumerate(thresholds[name]):
                here = counts.get((i, b), (0, 0))
                bad, good = bad + here[0], good + here[1]
                for above, x, y in ((False, bad, good), (True, all_bad - bad, all_good - good)):
                    if (gain := _gain(x, y, all_bad, all_good)) > most + 1e-9:
                        best, most = Condition(name, above, threshold), gain
        if not best:
            break
        rule += (best,)
    return rule


def _pruned(rows: DataFrame, rule: Rule) -> tuple[Rule, int, int]:
    """The prefix of the rule with the best (bad - good) / covered on ``rows``, shorter ones first, and
    the bad and good rows it covers."""
    sums = [F.sum(F.when(F.expr(rule_sql(rule[:n])), x).otherwise(0)) for n in range(1, len(rule) + 1)
            for x in (F.col("bad"), 1 - F.col("bad"))]
    found = [x or 0 for x in rows.agg(*sums).first()]
    worth = lambda n: (found[2 * n] - found[2 * n + 1]) / max(1, found[2 * n] + found[2 * n + 1])
    best = max(range(len(rule)), key=lambda n: (round(worth(n), 9), -n))
    return rule[: best + 1], found[2 * best], found[2 * best + 1]


def learn_rules(spark: SparkSession, labelled: DataFrame) -> list[Rule]:
    """Decision list for ``labelled``: the statistics with doc_id and ``good`` (1 or 0; null rows are
    ignored). Without both kinds of documents the list is empty."""
    rows = labelled.where("good IS NOT NULL").withColumn("bad", F.when(F.col("good") == 0, 1).otherwise(0))
    steps = [i / THRESHOLDS for i in range(1, THRESHOLDS)]
    marks = rows.agg(*[F.percentile_approx(F.expr(e), steps, 1000).alias(s) for s, e in SHARES.items()]).first()
    thresholds = {s: sorted(set(marks[s])) for s in SHARES if marks[s]}
    if not thresholds:
        return []
    bins = {f"bin_{s}": F.expr(f"size(filter(array({', '.join(f'{x!r}D' for x in t)}), x -> x < {SHARES[s]}))")
            for s, t in thresholds.items()}
    rows = keep(spark, rows.withColumns(bins).withColumn("fold", row_hash_split("doc_id", 3)), "rule-statistics")
    rules: list[Rule] = []
    while len(rules) < MOST_RULES:
        left = rows.where(" AND ".join(f"NOT ({rule_sql(r)})" for r in rules) or "true")
        rule = _grow(left.where("fold > 0"), thresholds)
        if not rule:
            break
        rule, bad, good = _pruned(left.where("fold = 0"), rule)
        if bad < LEAST_COVERED or bad < LEAST_PRECISION * (bad + good):
            break
        rules.append(rule)
    return rules


def passes(rules: list[Rule]) -> Column:
    """False for documents that the first rule to apply finds bad, true for all others."""
    verdict = "".join(f" WHEN {rule_sql(r)} THEN false" for r in rules)
    return F.expr(f"CASE{verdict} ELSE true END") if rules else F.lit(True)


def judge_documents(spark: SparkSession, docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The statistics of every row of ``docs`` (doc_id, text) with base_failed and kept; rules are learned
    from ``labels`` (doc_id, quality). Several labels of a document that differ count as none."""
    measured = keep(spark, text_statistics(docs), "text-statistics")
    known = (labels.groupBy("doc_id").agg(F.min("quality").alias("good"), F.max("quality").alias("most"))
             .where("good = most").select("doc_id", "good"))
    rules = learn_rules(spark, measured.join(known, "doc_id"))
    failed = F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")
    return measured.withColumn("base_failed", failed).withColumn("kept", ~failed & passes(rules))


def keep_by_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """The statistics of every document and whether the rules keep it."""
    judged = judge_documents(spark, read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels"))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                         "base_failed", "kept")

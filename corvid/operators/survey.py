"""Time-use survey: activity families, the per-respondent summary and the grouped reports.

Activity columns fall into three families by name prefix, tested in order (primary needs, then
work, then other), so the first family that matches wins: ``t1801`` is primary needs although
``t18`` is listed under other. Columns matching no prefix belong to no family.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

# How an operator finds a named column: plain columns by default; a survey's narrow records
# resolve names to elements of their value array (see ``corvid.sources.survey.Survey.col``).
Resolver = Callable[[str], Column]

# Prefixes of the three activity families, in the order they are tested.
PRIMARY_NEEDS_PREFIXES = ["t01", "t03", "t11", "t1801", "t1803"]
WORK_PREFIXES = ["t05", "t1805"]
OTHER_PREFIXES = ["t02", "t04", "t06", "t07", "t08", "t09", "t10", "t12", "t13", "t14", "t15",
                  "t16", "t18"]
FAMILIES = [("primary", PRIMARY_NEEDS_PREFIXES), ("work", WORK_PREFIXES),
            ("other", OTHER_PREFIXES)]
REPORT_KEYS = ["working", "sex", "age"]
# Fixed output types of the per-respondent summary and of the grouped reports.
SUMMARY_SCHEMA = StructType([StructField(n, StringType()) for n in ["tucaseid", "working", "sex", "age"]]
                            + [StructField(n, DoubleType()) for n in ["primary_needs", "work", "other"]])
REPORT_SCHEMA = StructType([StructField(n, StringType()) for n in ["working", "sex", "age"]]
                           + [StructField(n, DoubleType()) for n in ["primary_needs", "work", "other"]])
MEASURES = ["primary_needs", "work", "other"]
FAMILY_MEASURE = {"primary": "primary_needs", "work": "work", "other": "other"}
MISSING_CODES = [-1.0, -2.0, -3.0]


def column_family(name: str) -> str | None:
    """The family of a column name (first matching prefix wins), or None."""
    for family, prefixes in FAMILIES:
        if any(name.startswith(p) for p in prefixes):
            return family
    return None


def classify_columns(columns: Sequence[str]) -> dict[str, list[str]]:
    """Family -> its columns in header order."""
    out: dict[str, list[str]] = {f: [] for f, _ in FAMILIES}
    for c in columns:
        fam = column_family(c)
        if fam:
            out[fam].append(c)
    return out


def family_expr(name: Column) -> Column:
    """The family of a column name held in a column, as a Spark expression (first match wins)."""
    expr = None
    for family, prefixes in FAMILIES:
        cond = None
        for p in prefixes:
            c = name.startswith(p)
            cond = c if cond is None else cond | c
        expr = F.when(cond, family) if expr is None else expr.when(cond, family)
    return expr


def classify_header(lines: DataFrame) -> DataFrame:
    """(column, position, family) for every header column after the first, read from the header
    lines that start the survey files."""
    heads = lines.where(F.col("line_no") == 1).select("line").distinct()
    cols = heads.select(F.posexplode(F.split("line", ",", -1)).alias("position", "column"))
    return (cols.where(F.col("position") > 0)
            .select("column", F.col("position").cast("int"), family_expr(F.col("column")).alias("family")))


def minutes_to_hours(columns: Sequence[str], col: Resolver = F.col) -> Column:
    """Sum of the columns' minutes divided by 60; 0.0 for no columns. The sum is folded over an
    array so hundreds of columns do not build a deep expression tree, and it is taken before the
    division so whole minutes add up exactly."""
    if not columns:
        return F.lit(0.0)
    return F.aggregate(F.array(*[col(c).cast("double") for c in columns]), F.lit(0.0),
                       lambda acc, v: acc + v) / F.lit(60.0)


def working_label(telfs: Column) -> Column:
    """'working' for labour force status 1 or 2, otherwise 'not working'."""
    return F.when((telfs >= 1) & (telfs < 3), "working").otherwise("not working")


def sex_label(tesex: Column) -> Column:
    """'male' for code 1, otherwise 'female'."""
    return F.when(tesex == 1, "male").otherwise("female")


def age_label(teage: Column) -> Column:
    """'young' for ages 15-22, 'active' for 23-55, otherwise 'elder' (bounds inclusive)."""
    return (F.when(teage.between(15, 22), "young").when(teage.between(23, 55), "active")
            .otherwise("elder"))


def time_use_summary(rows: DataFrame, columns: Sequence[str], col: Resolver = F.col) -> DataFrame:
    """(tucaseid, working, sex, age, primary_needs, work, other) for respondents with telfs <= 4.
    The first of ``columns`` is the respondent id."""
    fam = classify_columns(columns[1:])
    return rows.where(col("telfs") <= 4).select(
        col(columns[0]).alias("tucaseid"),
        working_label(col("telfs")).alias("working"), sex_label(col("tesex")).alias("sex"),
        age_label(col("teage")).alias("age"),
        *[minutes_to_hours(fam[f], col).alias(FAMILY_MEASURE[f]) for f, _ in FAMILIES])


def time_use_summary_typed(summary: DataFrame) -> DataFrame:
    """The summary conformed to its fixed schema: columns picked by name, in order, with their
    types checked."""
    return summary.to(SUMMARY_SCHEMA)


def mean_hours(hours: str, decimals: int = 1) -> str:
    """SQL for the mean of an hours column, rounded half away from zero. The minutes are added up as
    decimals and divided once, so the result doesn't depend on the order of rows. Hours too large for
    that, which no day has, are averaged as they are."""
    exact = f"SUM(TRY_CAST({hours} * 60 AS DECIMAL(18, 6))) / (60 * COUNT({hours}))"
    return f"CASE WHEN MAX(ABS({hours})) < 1e9 THEN CAST(ROUND({exact}, {decimals}) AS DOUBLE) ELSE ROUND(AVG({hours}), {decimals}) END"


def time_use_grouped(summary: DataFrame, decimals: int = 1) -> DataFrame:
    """Mean hours per (working, sex, age), rounded half away from zero, ordered by the keys."""
    return (summary.groupBy(*REPORT_KEYS)
            .agg(*[F.expr(mean_hours(m, decimals)).alias(m) for m in MEASURES])
            .orderBy(*REPORT_KEYS))


def gender_gap(summary: DataFrame) -> DataFrame:
    """Whether men and women of the same working status and age group spend different hours on each kind of activity
    (Welch's t-test): a row per group and activity with both numbers of respondents, both means, the standard error
    of their difference and the t value. One pass, whatever the number of activities."""
    def compared(hours: str) -> Column:
        by_sex = {sex: F.when(F.col("sex") == sex, F.col(hours)) for sex in ("male", "female")}
        (n_men, mean_men, var_men), (n_women, mean_women, var_women) = (
            (F.count(x), F.avg(x), F.var_samp(x)) for x in by_sex.values())
        error = F.when((n_men > 1) & (n_women > 1), F.sqrt(var_men / n_men + var_women / n_women))
        return F.struct(F.lit(hours).alias("activity"), n_men.alias("n_men"), n_women.alias("n_women"), mean_men.alias("mean_men"),
                        mean_women.alias("mean_women"), error.alias("std_error"))

    groups = summary.groupBy("working", "age").agg(F.array(*[compared(hours) for hours in MEASURES]).alias("compared"))
    t_value = F.when(F.col("std_error") > 0, F.round((F.col("mean_men") - F.col("mean_women")) / F.col("std_error"), 4))
    return groups.select("working", "age", F.inline("compared")).withColumn("t_value", t_value)


# The grouped report through SQL; ``{summary}`` is bound to a DataFrame or names a table.
TIME_USE_GROUPED_SQL = f"""
SELECT working, sex, age,
       {mean_hours("primary_needs")} AS primary_needs,
       {mean_hours("work")} AS work,
       {mean_hours("other")} AS other
FROM {{summary}}
GROUP BY working, sex, age
ORDER BY working, sex, age
"""


def time_use_grouped_sql(summary: DataFrame) -> DataFrame:
    """The grouped report produced by a SQL query over the summary."""
    return summary.sparkSession.sql(TIME_USE_GROUPED_SQL, summary=summary)


def time_use_grouped_by_values(summary: DataFrame) -> DataFrame:
    """One row per distinct (labels, hour values): the labels, the values as ``*_key`` and the
    values rounded to one decimal, ordered by the labels."""
    keys = REPORT_KEYS + MEASURES
    grouped = summary.groupBy(*keys).agg(F.count("*").alias("_n"))
    return grouped.select(*REPORT_KEYS, *[F.col(m).alias(f"{m}_key") for m in MEASURES],
                          *[F.round(F.col(m), 1).alias(m) for m in MEASURES]).orderBy(*REPORT_KEYS)


def activity_minutes_long(rows: DataFrame, columns: Sequence[str], col: Resolver = F.col) -> DataFrame:
    """(tucaseid, family, activity, minutes): one row per respondent and family column. Each row
    is turned into an array of (family, activity, minutes) for its family columns and exploded, so
    no wide unpivot or join is needed."""
    fam_of = [(c, column_family(c)) for c in columns[1:] if column_family(c)]
    if not fam_of:
        raise ValueError("no activity column belongs to a family")
    cells = F.array(*[F.struct(F.lit(f).alias("family"), F.lit(c).alias("activity"),
                               col(c).cast("double").alias("minutes")) for c, f in fam_of])
    return rows.select(col(columns[0]).alias("tucaseid"), F.inline(cells))


def recode_missing(rows: DataFrame, columns: Sequence[str] = ("telfs", "tesex", "teage"),
                   id_col: str = "tucaseid", col: Resolver = F.col) -> DataFrame:
    """Negative special codes (-1 blank, -2, -3 refused) become null in the given columns."""
    return rows.select(col(id_col).alias("tucaseid"), *[
        F.when(col(c).isin(MISSING_CODES), F.lit(None).cast("double"))
        .otherwise(col(c)).alias(c) for c in columns])

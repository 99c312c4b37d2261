"""Jobs over the wide time-use survey (``survey_lines``): typed respondents, activity families,
the per-respondent summary and the grouped reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from corvid.operators import survey as S
from corvid.session import read_table, run_folder
from corvid.sources import files
from corvid.sources.survey import Survey, ingest_survey, land_survey


def _survey(spark: SparkSession, data_dir: str) -> Survey:
    return ingest_survey(read_table(spark, data_dir, "survey_lines"))


def _summary(spark: SparkSession, data_dir: str) -> DataFrame:
    sv = _survey(spark, data_dir)
    return S.time_use_summary(sv.records, sv.columns, sv.col)


def classify_activity_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """(column, position, family) of every header column after the respondent id."""
    return S.classify_header(read_table(spark, data_dir, "survey_lines"))


def survey_lines_rejected(spark: SparkSession, data_dir: str) -> DataFrame:
    """(line_id, line) of the survey data lines that do not parse (wrong field count, a value that
    is not a number, an empty respondent id)."""
    return _survey(spark, data_dir).rejected


def time_use_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tucaseid, working, sex, age, primary_needs, work, other) per employable respondent."""
    return _summary(spark, data_dir)


def time_use_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Mean daily hours per (working, sex, age), one decimal. Malformed survey lines are kept in
    ``<out>/lines/accepted=false``; the report, ordered by the three labels, is stored in ``<out>/report``."""
    out = out_dir or run_folder(spark, "time_use_report")
    sv = land_survey(read_table(spark, data_dir, "survey_lines"), f"{out}/lines")
    report = S.time_use_grouped(S.time_use_summary(sv.records, sv.columns, sv.col))
    report.coalesce(1).write.parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report").orderBy(*S.REPORT_KEYS)


def time_use_report_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped report through a SQL query over the summary."""
    return S.time_use_grouped_sql(_summary(spark, data_dir))


def time_use_grouped_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report grouped by the labels and the hour values themselves, ordered by the labels."""
    return S.time_use_grouped_by_values(_summary(spark, data_dir))


def time_use_grouped_typed_compat(spark: SparkSession, data_dir: str) -> DataFrame:
    """The grouped report over the typed summary, with group means rounded to whole hours."""
    typed = S.time_use_summary_typed(_summary(spark, data_dir))
    return S.time_use_grouped(typed, decimals=0).to(S.REPORT_SCHEMA)


def time_use_gender_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """(working, age, activity, n_men, n_women, mean_men, mean_women, std_error, t_value): how far the daily hours of men and
    women of the same status and age group differ."""
    return S.gender_gap(_summary(spark, data_dir))


def catalog_time_use_table(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Saves the summary as a named catalog table (stored under ``<out>/summary``) and runs the
    grouped report as a SQL query over that table."""
    out = out_dir or run_folder(spark, "catalog_time_use")
    name = files.save_table(_summary(spark, data_dir), f"{out}/summary", "time_use_summary")
    return spark.sql(S.TIME_USE_GROUPED_SQL.format(summary=name))


def activity_minutes_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tucaseid, family, activity, minutes) for every respondent and family column."""
    sv = _survey(spark, data_dir)
    return S.activity_minutes_long(sv.records, sv.columns, sv.col)


def recode_survey_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """(tucaseid, telfs, tesex, teage) with the negative special codes turned into nulls."""
    sv = _survey(spark, data_dir)
    return S.recode_missing(sv.records, id_col=sv.columns[0], col=sv.col)


# --- reference SQL (DuckDB dialect) over the raw survey_lines table ----------------------------

def _starts_any(col: str, prefixes: list[str]) -> str:
    return "(" + " OR ".join(f"starts_with({col}, '{p}')" for p in prefixes) + ")"


_DECIMAL = r"[ \t]*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?[ \t]*"

_SURVEY_CTE = f"""
_hdr AS (SELECT string_split(min(line), ',') AS h FROM survey_lines WHERE line_no = 1),
_cols AS (
  SELECT i, h[i] AS name,
    CASE WHEN {_starts_any('h[i]', S.PRIMARY_NEEDS_PREFIXES)} THEN 'primary'
         WHEN {_starts_any('h[i]', S.WORK_PREFIXES)} THEN 'work'
         WHEN {_starts_any('h[i]', S.OTHER_PREFIXES)} THEN 'other' END AS family
  FROM _hdr, range(2, len(h) + 1) r(i)
),
_pos AS (
  SELECT coalesce(list(i ORDER BY i) FILTER (WHERE family = 'primary'), []) AS p_primary,
         coalesce(list(i ORDER BY i) FILTER (WHERE family = 'work'), []) AS p_work,
         coalesce(list(i ORDER BY i) FILTER (WHERE family = 'other'), []) AS p_other,
         max(i) FILTER (WHERE name = 'telfs') AS p_telfs,
         max(i) FILTER (WHERE name = 'tesex') AS p_tesex,
         max(i) FILTER (WHERE name = 'teage') AS p_teage
  FROM _cols
),
_fields AS (
  SELECT line_id, line, string_split(line, ',') AS f FROM survey_lines WHERE line_no > 1
),
_checked AS (
  SELECT line_id, line, f,
         coalesce(len(f) = len(h) AND regexp_replace(f[1], '^"(.*)"$', '\\1') <> ''
                  AND len(list_filter(f[2:], lambda x: NOT regexp_full_match(x, '{_DECIMAL}'))) = 0,
                  false) AS ok
  FROM _fields, _hdr
),
respondents AS (
  SELECT regexp_replace(f[1], '^"(.*)"$', '\\1') AS tucaseid,
         list_transform(f, lambda x: TRY_CAST(trim(x, ' ' || chr(9)) AS DOUBLE)) AS v
  FROM _checked WHERE ok
),
summary AS (
  SELECT tucaseid,
    CASE WHEN v[p_telfs] >= 1 AND v[p_telfs] < 3 THEN 'working' ELSE 'not working' END AS working,
    CASE WHEN v[p_tesex] = 1 THEN 'male' ELSE 'female' END AS sex,
    CASE WHEN v[p_teage] BETWEEN 15 AND 22 THEN 'young'
         WHEN v[p_teage] BETWEEN 23 AND 55 THEN 'active' ELSE 'elder' END AS age,
    coalesce(list_sum(list_transform(p_primary, lambda i: v[i])), 0.0) / 60 AS primary_needs,
    coalesce(list_sum(list_transform(p_work, lambda i: v[i])), 0.0) / 60 AS work,
    coalesce(list_sum(list_transform(p_other, lambda i: v[i])), 0.0) / 60 AS other
  FROM respondents, _pos WHERE v[p_telfs] <= 4
)
"""

SURVEY_LINES_REJECTED_SQL = "WITH " + _SURVEY_CTE + "SELECT line_id, line FROM _checked WHERE NOT ok"

ACTIVITY_FAMILIES_SQL = "WITH " + _SURVEY_CTE + \
    "SELECT name AS column, CAST(i - 1 AS INTEGER) AS position, family FROM _cols"

TIME_USE_SUMMARY_SQL = "WITH " + _SURVEY_CTE + "SELECT * FROM summary"

TIME_USE_REPORT_SQL = "WITH " + _SURVEY_CTE + """
SELECT working, sex, age, round(CAST(sum(CAST(primary_needs * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 1) AS primary_needs, round(CAST(sum(CAST(work * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 1) AS work,
       round(CAST(sum(CAST(other * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 1) AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age"""

TIME_USE_GENDER_GAP_SQL = "WITH " + _SURVEY_CTE + """,
_long AS (SELECT working, age, sex, unnest(['primary_needs', 'work', 'other']) AS activity, unnest([primary_needs, work, other]) AS hours FROM summary),
_gap AS (
  SELECT working, age, activity, count(*) FILTER (sex = 'male') AS n_men, count(*) FILTER (sex = 'female') AS n_women,
         avg(hours) FILTER (sex = 'male') AS mean_men, avg(hours) FILTER (sex = 'female') AS mean_women,
         sqrt(var_samp(hours) FILTER (sex = 'male') / n_men + var_samp(hours) FILTER (sex = 'female') / n_women) AS std_error
  FROM _long GROUP BY working, age, activity
)
SELECT *, round((mean_men - mean_women) / nullif(std_error, 0), 4) AS t_value FROM _gap"""

TIME_USE_WHOLE_HOURS_SQL = "WITH " + _SURVEY_CTE + """
SELECT working, sex, age, round(CAST(sum(CAST(primary_needs * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 0) AS primary_needs, round(CAST(sum(CAST(work * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 0) AS work,
       round(CAST(sum(CAST(other * 60 AS DECIMAL(18, 6))) AS DOUBLE) / (60 * count(*)), 0) AS other
FROM summary GROUP BY working, sex, age ORDER BY working, sex, age"""

TIME_USE_BY_VALUES_SQL = "WITH " + _SURVEY_CTE + """
SELECT DISTINCT working, sex, age, primary_needs AS primary_needs_key, work AS work_key,
       other AS other_key, round(primary_needs, 1) AS primary_needs, round(work, 1) AS work,
       round(other, 1) AS other
FROM summary ORDER BY working, sex, age"""

ACTIVITY_MINUTES_LONG_SQL = "WITH " + _SURVEY_CTE + """
SELECT r.tucaseid, c.family, c.name AS activity, r.v[c.i] AS minutes
FROM respondents r, _cols c WHERE c.family IS NOT NULL"""

RECODE_MISSING_SQL = "WITH " + _SURVEY_CTE + """
SELECT tucaseid,
  CASE WHEN v[p_telfs] IN (-1, -2, -3) THEN NULL ELSE v[p_telfs] END AS telfs,
  CASE WHEN v[p_tesex] IN (-1, -2, -3) THEN NULL ELSE v[p_tesex] END AS tesex,
  CASE WHEN v[p_teage] IN (-1, -2, -3) THEN NULL ELSE v[p_teage] END AS teage
FROM respondents, _pos"""

"""One consistent metadata row per sample from sheets that repeat and contradict each other."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cytospark.functions.names import researcher_names
from cytospark.plans import expected_sql as _ref
from cytospark.session import run_path
from cytospark.sources import tables

FIELDS = ["date", "experiment", "day", "subject", "kind", "instrument"]


def trimmed_text(text: str | Column) -> Column:
    """Without Unicode white space at both ends; null if nothing is left."""
    return F.nullif(F.regexp_replace(text, r"(?U)\A\s+|\s+\z", ""), F.lit(""))


def calendar_date(text: Column) -> Column:
    """The date written YYYY-MM-DD or DD/MM/YYYY; null for other texts and for days that do not exist."""
    year_first = F.regexp_replace(text, r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z", "$3-$2-$1")
    return F.when(year_first.rlike(r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"), year_first.try_cast("date"))


def course_day(text: Column) -> Column:
    """The number in '7' or 'd7'; null for other texts and beyond the range of int."""
    return F.nullif(F.regexp_extract(text, r"\Ad?([0-9]+)\z", 1), F.lit("")).try_cast("int")


def _typed(experiments: DataFrame) -> DataFrame:
    clean = {c: trimmed_text(c) for c in FIELDS}
    clean |= {"kind": F.lower(clean["kind"]), "date": calendar_date(clean["date"]), "day": course_day(clean["day"])}
    return experiments.withColumns(clean)


def sample_metadata(experiments: DataFrame) -> DataFrame:
    """(sample, date, experiment, day, subject, kind, instrument, researchers, conflicts), one row per sample.

    A field has the value that all the sample's rows with one agree on;
    ``conflicts`` lists the fields with several. Unreadable dates and days count
    as missing. ``researchers`` has each name once, in order of UTF-8 bytes.
    Least and greatest values tell whether all agree, so rows are reduced before they are shuffled.
    """
    names = F.filter(researcher_names("researchers"), lambda n: n != "")
    ends = [e for c in FIELDS for e in (F.min(c).alias(f"{c}_least"), F.max(c).alias(f"{c}_most"))]
    found = _typed(experiments).withColumn("names", names).groupBy("sample").agg(*ends, F.collect_set("names").alias("names"))
    differs = {c: F.col(f"{c}_least") != F.col(f"{c}_most") for c in FIELDS}
    conflicts = F.array_compact(F.array(*[F.when(differs[c], F.lit(c)) for c in FIELDS]))
    return found.select(
        "sample",
        *[F.when(~differs[c], F.col(f"{c}_least")).alias(c) for c in FIELDS],
        F.array_sort(F.array_distinct(F.flatten("names"))).alias("researchers"),
        conflicts.alias("conflicts"),
    )


def unreadable_metadata(experiments: DataFrame) -> DataFrame:
    """Date and day texts that cannot be read: (sample, field, text, n_rows)."""
    entries = [
        F.struct(F.lit(c).alias("field"), trimmed_text(c).alias("text"), read(trimmed_text(c)).isNull().alias("unread"))
        for c, read in (("date", calendar_date), ("day", course_day))
    ]
    found = experiments.select("sample", F.inline(F.array(*entries))).filter("text IS NOT NULL AND unread")
    return found.groupBy("sample", "field", "text").agg(F.count(F.lit(1)).alias("n_rows"))


def clean_sample_metadata(spark: SparkSession, folder: str, report: str | None = None) -> DataFrame:
    """Metadata of every sample of ``folder``; texts that cannot be read are reported in a table at ``report``."""
    experiments = tables.experiments(spark, folder)
    unreadable_metadata(experiments).write.mode("overwrite").parquet(report or run_path(spark, "unreadable-metadata"))
    return sample_metadata(experiments)


SPACE_PATTERN = "[\\s\\x{0085}\\x{00A0}\\x{1680}\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}\\x0B]"


def _clean(column: str) -> str:
    return f"nullif(regexp_replace({column}, '^{SPACE_PATTERN}+|{SPACE_PATTERN}+$', '', 'g'), '')"


SAMPLE_METADATA_SQL = f"""
WITH clean AS (
  SELECT sample, names,
         CASE WHEN regexp_matches({_clean('date')}, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN TRY_CAST({_clean('date')} AS DATE)
              WHEN regexp_matches({_clean('date')}, '^[0-9]{{2}}/[0-9]{{2}}/[0-9]{{4}}$')
              THEN CAST(try_strptime({_clean('date')}, '%d/%m/%Y') AS DATE) END AS date,
         {_clean('experiment')} AS experiment,
         TRY_CAST(nullif(regexp_extract({_clean('day')}, '^d?([0-9]+)$', 1), '') AS INTEGER) AS day,
         {_clean('subject')} AS subject, lower({_clean('kind')}) AS kind, {_clean('instrument')} AS instrument
  FROM ({_ref.NAMES})
)
SELECT sample, {', '.join(f'CASE WHEN min({c}) = max({c}) THEN min({c}) END AS {c}' for c in FIELDS)},
       list_sort(list_distinct(list_filter(flatten(list(names)), lambda n: n <> ''))) AS researchers,
       list_filter([{', '.join(f"CASE WHEN min({c}) <> max({c}) THEN '{c}' END" for c in FIELDS)}], lambda c: c IS NOT NULL) AS conflicts
FROM clean GROUP BY sample
"""

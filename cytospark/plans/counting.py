"""The count job and the researcher reports built on it.

The count job answers: how many valid measurements belong to each
researcher? Valid measurements are counted per sample first (partial
aggregation on the executors), then joined to the researcher names of each
experiments row, so the join and the final sum see one row per sample.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cytospark.operators import attribution as attr
from cytospark.plans import expected_sql as _ref
from cytospark.session import run_path, stored
from cytospark.sources import sinks, tables


def deliver_counts(counts: DataFrame, output: str | None = None) -> DataFrame:
    """Researcher counts in their order, computed once.

    With ``output``, they are also written there as ``researcher<TAB>count``
    lines in one ordered file (replacing earlier output); without it the first
    100 rows are shown. The returned names are those of the input, also where
    they hold a tab or a line break, which the text form cannot tell apart."""
    counts = stored(counts, "researcher-counts")
    if output:
        sinks.write_counts_tsv(counts, output)
    else:
        attr.order_counts(counts).limit(100).show(100, truncate=False)
    return attr.order_counts(counts)


def run_count_job(measurements: DataFrame, experiments: DataFrame, output: str | None = None) -> DataFrame:
    """Ordered (researcher, n_measurements); see ``deliver_counts`` for ``output``."""
    return deliver_counts(attr.count_by_researcher(measurements, experiments), output)


def measurements_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements per researcher, ordered by count then name; the
    counts are also written as tab-separated text under the shared folder."""
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    return run_count_job(m, e, run_path(spark, "researcher-counts-tsv"))


def preview_counts(spark: SparkSession, folder: str) -> DataFrame:
    """The first 100 researcher counts in their order, numbered from 1."""
    counts = attr.count_by_researcher(tables.measurements(spark, folder), tables.experiments(spark, folder))
    top = sinks.preview(counts, [F.col("n_measurements").desc(), F.col("researcher").asc()], 100)
    return top.select("position", "researcher", "n_measurements")


def write_counts_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Write the ordered counts twice to the same path (the second write
    replaces the first) and return the file's lines."""
    counts = attr.count_by_researcher(tables.measurements(spark, folder), tables.experiments(spark, folder))
    out = run_path(spark, "counts-tsv")
    sinks.write_counts_tsv(counts, out)
    sinks.write_counts_tsv(counts, out)
    return sinks.read_written_lines(spark, out)


def explode_researchers(spark: SparkSession, folder: str) -> DataFrame:
    """One row per researcher token of every experiments row, with its position."""
    return attr.explode_researchers(tables.experiments(spark, folder))


def researcher_sample_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Valid measurements per researcher and sample, with bag semantics."""
    return attr.researcher_sample_counts(tables.measurements(spark, folder), tables.experiments(spark, folder))


def researcher_counts_by_instrument(spark: SparkSession, folder: str) -> DataFrame:
    """Researcher counts split by the instrument named in the experiments row."""
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    return attr.counts_by_researcher_and(m, e, None, "instrument", "instrument").select(
        "researcher", "instrument", "n_measurements"
    )


def researcher_counts_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Researcher counts split by calendar month of acquisition."""
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    month = F.trunc(F.to_date(F.col("acquired_at")), "month")
    return attr.counts_by_researcher_and(m, e, month, None, "month").select("researcher", "month", "n_measurements")


def approx_distinct_samples_per_researcher(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct samples with valid rows per researcher, by HyperLogLog++
    (relative standard deviation 1%), so no per-researcher set is built."""
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    valid_samples = attr.valid_counts_by_sample(m).select("sample")
    owners = attr.explode_researchers(e).select("sample", "researcher")
    return (
        owners.join(valid_samples, "sample")
        .groupBy("researcher")
        .agg(F.approx_count_distinct("sample", 0.01).cast("bigint").alias("n_samples"))
    )


def top_samples_per_researcher(spark: SparkSession, folder: str, top: int = 3) -> DataFrame:
    """Each researcher's ``top`` owned samples with the most valid rows.

    The filter on ``row_number() <= top`` lets Spark insert a per-task group
    limit before the shuffle, so a researcher with many samples moves only
    ``top`` rows per task."""
    m, e = tables.measurements(spark, folder), tables.experiments(spark, folder)
    per_sample = attr.valid_counts_by_sample(m)
    owned = attr.sample_owners(e).join(per_sample, "sample")
    w = Window.partitionBy("researcher").orderBy(F.col("n_valid").desc(), F.col("sample").asc())
    ranked = owned.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= top)
    return ranked.select("researcher", F.col("rank").cast("int").alias("rank"), "sample", F.col("n_valid").cast("bigint"))


def normalized_name(name):
    """Unicode lower case, white space (including U+00A0 and tabs) removed at
    both ends and inner runs replaced by one space."""
    trimmed = F.regexp_replace(name, r"(?U)\A\s+|\s+\z", "")
    return F.lower(F.regexp_replace(trimmed, r"(?U)\s+", " "))


def researcher_name_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Names that differ only in case or white space, grouped by normal form."""
    tokens = attr.explode_researchers(tables.experiments(spark, folder))
    spellings = tokens.groupBy("researcher").agg(F.count(F.lit(1)).alias("n_tokens"))
    spellings = spellings.withColumn("normalized_name", normalized_name(F.col("researcher"))).filter(
        F.col("normalized_name") != ""
    )
    w = Window.partitionBy("normalized_name")
    return (
        spellings.withColumn("_variants", F.count(F.lit(1)).over(w))
        .filter(F.col("_variants") >= 2)
        .select("normalized_name", F.col("researcher").alias("spelling"), "n_tokens")
    )


# ---------------------------------------------------------------------------
# Expected results as SQL (DuckDB), for the tests
# ---------------------------------------------------------------------------

_VALID_PER_SAMPLE = f"SELECT sample, count(*) AS n_valid FROM measurements WHERE {_ref.VALID} GROUP BY sample"

RESEARCHER_COUNTS_SQL = f"""
WITH tokens AS ({_ref.TOKENS}), valid AS ({_VALID_PER_SAMPLE})
SELECT researcher, CAST(sum(n_valid) AS BIGINT) AS n_measurements
FROM tokens JOIN valid USING (sample)
GROUP BY researcher
ORDER BY n_measurements DESC, researcher
"""

PREVIEW_COUNTS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_measurements DESC, researcher) AS INTEGER) AS position, researcher, n_measurements
FROM ({RESEARCHER_COUNTS_SQL}) ORDER BY position LIMIT 100
"""

COUNTS_TSV_LINES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY n_measurements DESC, researcher) AS INTEGER) AS line_no,
       researcher || chr(9) || CAST(n_measurements AS VARCHAR) AS line
FROM ({RESEARCHER_COUNTS_SQL})
"""

RESEARCHER_TOKENS_SQL = f"SELECT sample, CAST(position AS INTEGER) AS position, researcher FROM ({_ref.TOKENS})"

RESEARCHER_SAMPLE_COUNTS_SQL = f"""
WITH tokens AS ({_ref.TOKENS}), valid AS ({_VALID_PER_SAMPLE})
SELECT researcher, sample, CAST(sum(n_valid) AS BIGINT) AS n_measurements
FROM tokens JOIN valid USING (sample) GROUP BY researcher, sample
"""

RESEARCHER_COUNTS_BY_INSTRUMENT_SQL = f"""
WITH tokens AS ({_ref.TOKENS}), valid AS ({_VALID_PER_SAMPLE})
SELECT researcher, instrument, CAST(sum(n_valid) AS BIGINT) AS n_measurements
FROM tokens JOIN valid USING (sample) GROUP BY researcher, instrument
"""

RESEARCHER_COUNTS_BY_MONTH_SQL = f"""
WITH tokens AS ({_ref.TOKENS}),
valid AS (SELECT sample, CAST(date_trunc('month', acquired_at) AS DATE) AS month, count(*) AS n_valid
          FROM measurements WHERE {_ref.VALID} GROUP BY ALL)
SELECT researcher, month, CAST(sum(n_valid) AS BIGINT) AS n_measurements
FROM tokens JOIN valid USING (sample) GROUP BY researcher, month
"""

TOP_SAMPLES_PER_RESEARCHER_SQL = f"""
WITH owners AS (SELECT DISTINCT sample, researcher FROM ({_ref.TOKENS})), valid AS ({_VALID_PER_SAMPLE})
SELECT researcher, CAST(row_number() OVER (PARTITION BY researcher ORDER BY n_valid DESC, sample) AS INTEGER) AS rank,
       sample, n_valid
FROM owners JOIN valid USING (sample)
QUALIFY rank <= 3
"""

APPROX_DISTINCT_SAMPLES_EXACT_SQL = f"""
WITH owners AS (SELECT DISTINCT sample, researcher FROM ({_ref.TOKENS})), valid AS ({_VALID_PER_SAMPLE})
SELECT researcher, count(DISTINCT sample) AS n_samples FROM owners JOIN valid USING (sample) GROUP BY researcher
"""

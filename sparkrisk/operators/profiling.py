"""Table profiles: shape, missing and distinct counts, summaries, correlations, histograms,
kernel densities and box-plot statistics.

Every profile is one or two aggregations over the table. Columns are handled
together (one wide aggregate, or an unpivot to ``(column_name, value)`` followed
by a grouped aggregate), so the table is scanned once per pass whatever the
number of columns. Only bounded state reaches the driver: per-column
statistics used to place histogram bins and density grids.

Exact quantiles come from ``order_statistics``, a selection by repeated
histograms over shrinking value intervals: a few aggregate passes, with no
task ever holding a column's values. ``approx_quantiles`` (one pass of
quantile sketches) and ``binned_density_estimate`` are the cheaper variants for
very large inputs.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrisk.functions import nan_to_null, not_missing
from sparkrisk.operators.running import totals_before


def _quoted(c: str) -> Column:
    return F.col(f"`{c}`")


def _as_double(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = _quoted(c).cast("double")
    return nan_to_null(col) if isinstance(dtype, (T.DoubleType, T.FloatType)) else col


def long_values(df: DataFrame, cols: list[str], extra: list[str] = ()) -> DataFrame:
    """Unpivot numeric ``cols`` into ``(column_name, value double)``; NaN and null dropped."""
    wide = df.select(*[_quoted(c) for c in extra], *[_as_double(df, c).alias(c) for c in cols])
    out = wide.unpivot(list(extra), cols, "column_name", "value")
    return out.filter(F.col("value").isNotNull())


# ---------------------------------------------------------------- shape and counts


def table_overview(df: DataFrame) -> DataFrame:
    """Per column: position, SQL type, non-missing count; plus row and column counts."""
    fields = df.schema.fields
    agg = df.agg(
        F.count(F.lit(1)).alias("__rows"),
        *[
            F.count_if(not_missing(_quoted(f.name), f.dataType)).alias(f"__c{i}")
            for i, f in enumerate(fields)
        ],
    )
    entries = [
        F.struct(
            F.lit(f.name).alias("column_name"),
            F.lit(i + 1).alias("position"),
            F.lit(f.dataType.simpleString()).alias("data_type"),
            F.col(f"__c{i}").alias("non_null"),
        )
        for i, f in enumerate(fields)
    ]
    return agg.select(F.explode(F.array(*entries)).alias("e"), "__rows").select(
        "e.column_name",
        "e.position",
        "e.data_type",
        "e.non_null",
        F.col("__rows").alias("row_count"),
        F.lit(len(fields)).alias("column_count"),
    )


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows minus distinct rows over all columns (null equals null, NaN equals NaN)."""
    groups = df.groupBy(*[_quoted(c) for c in df.columns]).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column the null (or NaN, for doubles) count, and an '(all)' total row."""
    fields = df.schema.fields
    agg = df.agg(
        *[
            F.count_if(~not_missing(_quoted(f.name), f.dataType)).alias(f"__m{i}")
            for i, f in enumerate(fields)
        ]
    )
    total = sum((F.col(f"__m{i}") for i in range(len(fields))), F.lit(0).cast("long"))
    entries = [
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"__m{i}").alias("missing"))
        for i, f in enumerate(fields)
    ] + [F.struct(F.lit("(all)").alias("column_name"), total.alias("missing"))]
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.column_name", "e.missing")


def distinct_counts(df: DataFrame, cols: list[str] | None = None) -> DataFrame:
    """Exact distinct non-missing values per column (text compared exactly, numbers by value).

    Columns are read and counted one by one. Counting them together would copy each row once a
    column, and hold all copies of a partition in one task's memory.
    """
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    counts = [
        df.select(_quoted(f.name).alias("value"))
        .where(not_missing(F.col("value"), f.dataType))
        .distinct()
        .agg(F.lit(f.name).alias("column_name"), F.count(F.lit(1)).alias("distinct_values"))
        for f in fields
    ]
    return reduce(DataFrame.unionAll, counts)


def approx_distinct_counts(
    df: DataFrame, cols: list[str] | None = None, rsd: float = 0.02, exact_below: int = 1000
) -> DataFrame:
    """Estimated distinct non-missing values per column.

    One pass of HyperLogLog++ sketches (relative standard deviation ``rsd``)
    estimates every column; a second pass counts exactly the columns estimated
    at ``exact_below`` or fewer values, which are cheap to count because
    map-side de-duplication leaves few rows to shuffle. Small columns are
    therefore exact and large ones carry only the sketch error.
    """
    spark = df.sparkSession
    fields = [f for f in df.schema.fields if cols is None or f.name in cols]
    present = {f.name: F.when(not_missing(_quoted(f.name), f.dataType), _quoted(f.name)) for f in fields}
    est_row = df.agg(
        *[F.approx_count_distinct(present[f.name], rsd).alias(f"__a{i}") for i, f in enumerate(fields)]
    ).first()
    estimates = {f.name: float(est_row[f"__a{i}"]) for i, f in enumerate(fields)}
    small = [f.name for f in fields if estimates[f.name] <= exact_below]
    if small:
        exact_row = df.agg(
            *[F.count_distinct(present[c]).alias(f"__e{i}") for i, c in enumerate(small)]
        ).first()
        for i, c in enumerate(small):
            estimates[c] = float(exact_row[f"__e{i}"])
    return spark.createDataFrame(
        [(f.name, estimates[f.name]) for f in fields], "column_name string, distinct_values double"
    )


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Frequency of each non-null value per column, ranked by count desc then value.

    Ranks come from running totals over sorted ranges, so no single task orders a column's
    values, however many share one count.
    """
    wide = df.select(*[_quoted(c).cast("string").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "value").filter(F.col("value").isNotNull())
    counts = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("row_count")).withColumn("__one", F.lit(1))
    ranked = totals_before(counts, "column_name", [F.desc("row_count"), F.asc("value")], ["__one"])
    return ranked.select("column_name", "value", "row_count", (F.col("__one_before") + 1).cast("int").alias("rank"))


# ---------------------------------------------------------------- exact order statistics


SELECTION_BUCKETS = 4096
SELECTION_COLLECT_LIMIT = 100_000


def order_statistics(
    long: DataFrame,
    wanted: dict[str, list[int]],
    seeds: dict[tuple[str, int], tuple[float, float]] | None = None,
    buckets: int = SELECTION_BUCKETS,
    collect_limit: int = SELECTION_COLLECT_LIMIT,
) -> dict[tuple[str, int], float]:
    """Exact k-th smallest values (0-based ranks) of ``long`` (column_name, value).

    Each target keeps an interval [lo, hi] thought to hold its value,
    optionally seeded from a quantile sketch (``seeds``). A pass reads the values
    once. Per target, it counts those below lo and histograms those inside into
    ``buckets`` buckets - one grouped aggregate with map-side combine whose
    collected result has at most targets x (buckets + 2) rows - and narrows the
    interval to the bucket holding the rank (falling back to the whole range if
    a seed missed). A target is settled once its bucket holds one distinct
    value, or few enough values (``collect_limit``) to fetch and sort in one
    batched job. No task ever holds a column's values, so memory stays bounded.
    """
    spark = long.sparkSession
    counts = {
        r["column_name"]: r
        for r in long.groupBy("column_name")
        .agg(F.count("value").alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
        .collect()
    } if seeds is None else None
    state, result = {}, {}
    for c, ranks in wanted.items():
        for k in ranks:
            if counts is not None:
                st = counts.get(c)
                if st is None or not 0 <= k < st["n"]:
                    continue
                state[(c, k)] = (st["lo"], st["hi"])
            elif (c, k) in seeds:
                state[(c, k)] = seeds[(c, k)]
    while state:
        ids = list(state)
        targets = spark.createDataFrame(
            [(i, c, float(state[(c, k)][0]), float(state[(c, k)][1])) for i, (c, k) in enumerate(ids)],
            "__t int, column_name string, __lo double, __hi double",
        )
        width = (F.col("__hi") - F.col("__lo")) / F.lit(buckets)
        # One grouping counts both: bucket -1 holds the values below an interval, bucket
        # ``buckets`` those above, and the others the values inside. Both ends of an interval have
        # a bucket of their own, so each round narrows it, even where an end is infinite.
        bucket = (
            F.when(F.col("value") < F.col("__lo"), F.lit(-1))
            .when(F.col("value") > F.col("__hi"), F.lit(buckets))
            .when(F.col("value") == F.col("__lo"), F.lit(0))
            .when(F.col("value") == F.col("__hi"), F.lit(buckets - 1))
            .otherwise(F.least(F.floor((F.col("value") - F.col("__lo")) / width) + 1, F.lit(buckets - 2)))
        )
        # The target list is bounded (columns x ranks), so it is broadcast.
        hist = (
            long.where("value is not null")
            .join(F.broadcast(targets), "column_name")
            .groupBy("__t", bucket.cast("int").alias("__b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("value").alias("lo"), F.max("value").alias("hi"))
            .collect()
        )
        per_target: dict[int, list] = {}
        for r in hist:
            per_target.setdefault(r["__t"], []).append(r)
        fetch = []
        for i, (c, k) in enumerate(ids):
            lo, hi = state.pop((c, k))
            found = sorted(per_target.get(i, []), key=lambda r: r["__b"])
            within = [r for r in found if 0 <= r["__b"] < buckets]
            below = sum(r["n"] for r in found if r["__b"] < 0)
            seen = below
            if k < below or k >= below + sum(r["n"] for r in within):
                low, high = (found[0]["lo"], found[-1]["hi"]) if found else (lo, hi)
                state[(c, k)] = (low, high)
                continue
            for r in within:
                if seen + r["n"] > k:
                    if r["__b"] in (0, buckets - 1) or r["lo"] == r["hi"]:
                        result[(c, k)] = r["lo"]
                    elif r["n"] <= collect_limit:
                        fetch.append((c, k, r["lo"], r["hi"], seen))
                    else:
                        state[(c, k)] = (r["lo"], r["hi"])
                    break
                seen += r["n"]
        if fetch:
            ranges = spark.createDataFrame(
                [(j, c, float(lo), float(hi)) for j, (c, _, lo, hi, _) in enumerate(fetch)],
                "__f int, column_name string, __lo double, __hi double",
            )
            # One job fetches every settled bucket; each holds at most collect_limit values.
            found: dict[int, list] = {}
            for r in (
                long.join(F.broadcast(ranges), "column_name")
                .filter((F.col("value") >= F.col("__lo")) & (F.col("value") <= F.col("__hi")))
                .select("__f", "value")
                .collect()
            ):
                found.setdefault(r["__f"], []).append(r["value"])
            for j, (c, k, _, _, below) in enumerate(fetch):
                result[(c, k)] = sorted(found[j])[k - below]
    return result


SKETCH_ACCURACY = 10000


def _quantile_summary(long: DataFrame, probabilities: list[float]) -> dict[str, dict]:
    """Per column: count, moments, extremes and sketch values bracketing each probability."""
    margin = 3.0 / SKETCH_ACCURACY
    probes = sorted({min(1.0, max(0.0, p + d)) for p in probabilities for d in (-margin, margin)})
    rows = (
        long.groupBy("column_name")
        .agg(
            F.count("value").alias("count"),
            F.avg("value").alias("mean"),
            F.stddev_samp("value").alias("std"),
            F.min("value").alias("min"),
            F.max("value").alias("max"),
            F.percentile_approx("value", probes, SKETCH_ACCURACY).alias("__sketch"),
        )
        .collect()
    )
    out = {}
    for r in rows:
        d = r.asDict()
        d["brackets"] = {
            p: (
                d["__sketch"][probes.index(min(1.0, max(0.0, p - margin)))],
                d["__sketch"][probes.index(min(1.0, max(0.0, p + margin)))],
            )
            for p in probabilities
        }
        out[r["column_name"]] = d
    return out


def interpolated_quantiles(
    long: DataFrame, summary: dict[str, dict], probabilities: list[float]
) -> dict[tuple[str, float], float | None]:
    """Quantiles by linear interpolation at position p * (n - 1) of the sorted values.

    ``summary`` is ``_quantile_summary`` of the same values; its sketch brackets
    seed the exact selection.
    """
    wanted: dict[str, list[int]] = {}
    seeds = {}
    for c, st in summary.items():
        n = st["count"]
        ranks = set()
        for p in probabilities:
            k = math.floor(p * (n - 1))
            for r in (k, min(k + 1, n - 1)):
                ranks.add(r)
                seeds[(c, r)] = st["brackets"][p]
        wanted[c] = sorted(ranks)
    values = order_statistics(long, wanted, seeds=seeds)
    out = {}
    for c, st in summary.items():
        n = st["count"]
        for p in probabilities:
            pos = p * (n - 1)
            k = math.floor(pos)
            lower, upper = values[(c, k)], values[(c, min(k + 1, n - 1))]
            out[(c, p)] = lower + (upper - lower) * (pos - k)
    return out


# ---------------------------------------------------------------- summaries


def describe_numeric(df: DataFrame, cols: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact linear-interpolated quartiles and max per column.

    One pass gives the moments and a quantile sketch; ``order_statistics`` then
    finds the exact quartile values starting from the sketch's brackets.
    """
    spark = df.sparkSession
    long = long_values(df, cols)
    probabilities = [0.25, 0.5, 0.75]
    summary = _quantile_summary(long, probabilities)
    q = interpolated_quantiles(long, summary, probabilities)
    rows = []
    for c in cols:
        m = summary.get(c)
        if m is None:
            rows.append((c, 0, None, None, None, None, None, None, None))
            continue
        rows.append(
            (c, m["count"], m["mean"], m["std"], m["min"], q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)], m["max"])
        )
    return spark.createDataFrame(
        rows,
        "column_name string, count bigint, mean double, std double, min double, "
        "q25 double, q50 double, q75 double, max double",
    )


def approx_quantiles(df: DataFrame, cols: list[str], accuracy: int = 10000) -> DataFrame:
    """Exact count, min, max and approximate quartiles with rank error at most n/``accuracy``.

    Quartiles are actual column values (no interpolation). Memory per column is
    bounded by the sketch size, independent of rows and distinct values.
    """
    long = long_values(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.min("value").alias("min"),
        F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy).alias("__q"),
        F.max("value").alias("max"),
    )
    names = df.sparkSession.createDataFrame([(c,) for c in cols], "column_name string")
    return (
        F.broadcast(names)
        .join(stats, "column_name", "left")
        .select(
            "column_name",
            F.coalesce("count", F.lit(0)).cast("long").alias("count"),
            "min",
            F.col("__q")[0].alias("q25"),
            F.col("__q")[1].alias("q50"),
            F.col("__q")[2].alias("q75"),
            "max",
        )
    )


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over rows where both are present.

    Null (not an error) with fewer than two such rows or a constant column.
    Each unordered pair is aggregated once and mirrored, so the matrix is exactly
    symmetric.
    """
    values = {c: _as_double(df, c) for c in cols}
    pairs = [(i, j) for i in range(len(cols)) for j in range(i, len(cols))]
    aggs = []
    for i, j in pairs:
        x, y = values[cols[i]], values[cols[j]]
        aggs += [
            F.regr_sxy(y, x).alias(f"__xy{i}_{j}"),
            F.regr_sxx(y, x).alias(f"__xx{i}_{j}"),
            F.regr_syy(y, x).alias(f"__yy{i}_{j}"),
        ]
    agg = df.agg(*aggs)
    entries = []
    for i, j in pairs:
        corr = F.try_divide(
            F.col(f"__xy{i}_{j}"), F.sqrt(F.col(f"__xx{i}_{j}") * F.col(f"__yy{i}_{j}"))
        )
        corr = F.when(F.col(f"__xx{i}_{j}") > 0, corr)
        for a, b in {(i, j), (j, i)}:
            entries.append(F.struct(F.lit(cols[a]).alias("x"), F.lit(cols[b]).alias("y"), corr.alias("corr")))
    return agg.select(F.explode(F.array(*entries)).alias("e")).select("e.*")


# ---------------------------------------------------------------- histograms and densities


def _range_stats(df: DataFrame, cols: list[str]) -> dict[str, dict]:
    """Count, min, max, sample std per column, collected (one row per column)."""
    rows = (
        long_values(df, cols)
        .groupBy("column_name")
        .agg(
            F.count("value").alias("n"),
            F.min("value").alias("lo"),
            F.max("value").alias("hi"),
            F.stddev_samp("value").alias("s"),
        )
        .collect()
    )
    return {r["column_name"]: r.asDict() for r in rows}


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Counts in ``bins`` equal-width bins over [min, max] per column, empty bins included.

    Bin b holds lower <= v < upper; the maximum goes into the last bin. A
    constant column spans value +- 0.5.
    """
    long = long_values(df, cols)
    ranges = long.groupBy("column_name").agg(F.min("value").alias("__min"), F.max("value").alias("__max"))
    ranges = ranges.select(
        "column_name",
        F.when(F.col("__min") == F.col("__max"), F.col("__min") - 0.5).otherwise(F.col("__min")).alias("lo"),
        F.when(F.col("__min") == F.col("__max"), F.col("__max") + 0.5).otherwise(F.col("__max")).alias("hi"),
    ).withColumn("w", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # One row per profiled column: a broadcast of bounded size.
    ranged = long.join(F.broadcast(ranges), "column_name")
    b0 = F.least(F.greatest(F.floor((F.col("value") - F.col("lo")) / F.col("w")) + 1, F.lit(1)), F.lit(bins))
    lower = F.col("lo") + (b0 - 1) * F.col("w")
    upper = F.col("lo") + b0 * F.col("w")
    b1 = (
        F.when(F.col("value") < lower, b0 - 1)
        .when((F.col("value") >= upper) & (b0 < bins), b0 + 1)
        .otherwise(b0)
    )
    binned = ranged.select(
        "column_name", F.least(F.greatest(b1, F.lit(1)), F.lit(bins)).cast("int").alias("bin")
    )
    counts = binned.groupBy("column_name", "bin").agg(F.count(F.lit(1)).alias("row_count"))
    skeleton = ranges.withColumn("bin", F.explode(F.sequence(F.lit(1), F.lit(bins))))
    return (
        skeleton.join(counts, ["column_name", "bin"], "left")
        .select(
            "column_name",
            "bin",
            (F.col("lo") + (F.col("bin") - 1) * F.col("w")).alias("lower"),
            (F.col("lo") + F.col("bin") * F.col("w")).alias("upper"),
            F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        )
    )


_SQRT_2PI = math.sqrt(2.0 * math.pi)


def _density_frame(
    spark,
    stats: dict[str, dict],
    cols: list[str],
    points: int,
    values: DataFrame,
    hist_bins: int,
    with_scaled: bool,
) -> DataFrame:
    """Gaussian kernel sums at every grid point of every column.

    ``values`` holds (column_name, value, weight). Each value is expanded to the
    ``points`` grid of its column inside the scan and summed per
    (column, point) with map-side partial aggregation, so the shuffle carries
    at most columns x points partial sums per task.
    """
    params = []
    for c in cols:
        st = stats.get(c)
        if not st or st["n"] < 2 or st["lo"] == st["hi"] or not st["s"]:
            continue
        n, lo, hi, s = st["n"], float(st["lo"]), float(st["hi"]), float(st["s"])
        params.append((c, lo, hi, s * n ** (-0.2), n))
    schema = "column_name string, point int, x double, density double" + (
        ", scaled double" if with_scaled else ""
    )
    if not params:
        return spark.createDataFrame([], schema)
    # One row per profiled column: a broadcast of bounded size.
    grid = spark.createDataFrame(params, "column_name string, __lo double, __hi double, __h double, __n long")
    x = F.col("__lo") + F.col("point") * (F.col("__hi") - F.col("__lo")) / F.lit(points - 1)
    z = (x - F.col("value")) / F.col("__h")
    kernel = F.exp(-(z * z) / 2.0) * F.col("weight")
    sums = (
        values.join(F.broadcast(grid), "column_name")
        .select("*", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
        .groupBy("column_name", "point", "__lo", "__hi", "__h", "__n")
        .agg(F.sum(kernel).alias("__k"))
    )
    density = F.col("__k") / (F.col("__n") * F.col("__h") * F.lit(_SQRT_2PI))
    out = [
        "column_name",
        F.col("point").cast("int").alias("point"),
        x.alias("x"),
        density.alias("density"),
    ]
    if with_scaled:
        out.append((density * F.col("__n") * (F.col("__hi") - F.col("__lo")) / F.lit(hist_bins)).alias("scaled"))
    return sums.select(*out)


def density_estimate(df: DataFrame, cols: list[str], points: int = 200, hist_bins: int = 30) -> DataFrame:
    """Exact Gaussian kernel density at ``points`` evenly spaced points from min to max.

    Bandwidth h = sample std * n^(-1/5). ``scaled`` is the density times n times
    the histogram bin width, the curve drawn over the histogram. Columns with
    fewer than two values or no spread give no rows.
    """
    stats = _range_stats(df, cols)
    # Equal values have equal kernels: only distinct ones are expanded to the grid.
    values = long_values(df, cols).groupBy("column_name", "value").agg(F.count("*").cast("double").alias("weight"))
    return _density_frame(df.sparkSession, stats, cols, points, values, hist_bins, True)


def binned_density_estimate(
    df: DataFrame, cols: list[str], points: int = 200, shift_fraction: float = 0.05
) -> DataFrame:
    """Kernel density from values pre-binned to width 2 * ``shift_fraction`` * h.

    Each value moves at most ``shift_fraction`` * h (to its bin centre), which
    bounds the density error by about 0.61 * shift_fraction / (h * sqrt(2 pi)).
    The kernel pass then runs over occupied bins instead of rows.
    """
    spark = df.sparkSession
    stats = _range_stats(df, cols)
    widths = []
    for c in cols:
        st = stats.get(c)
        if st and st["n"] >= 2 and st["lo"] != st["hi"] and st["s"]:
            h = st["s"] * st["n"] ** (-0.2)
            widths.append((c, float(st["lo"]), 2.0 * shift_fraction * h))
    if not widths:
        return spark.createDataFrame([], "column_name string, point int, x double, density double")
    # One row per profiled column: a broadcast of bounded size.
    bin_grid = spark.createDataFrame(widths, "column_name string, __blo double, __bw double")
    bins = (
        long_values(df, cols)
        .join(F.broadcast(bin_grid), "column_name")
        .withColumn("__b", F.floor((F.col("value") - F.col("__blo")) / F.col("__bw")))
        .groupBy("column_name", "__b", "__blo", "__bw")
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
        .select(
            "column_name",
            (F.col("__blo") + (F.col("__b") + 0.5) * F.col("__bw")).alias("value"),
            "weight",
        )
    )
    return _density_frame(spark, stats, cols, points, bins, 30, False)


# ---------------------------------------------------------------- box plots


def box_statistics(df: DataFrame, cols: list[str], extra: list[str] = ()) -> tuple[DataFrame, DataFrame]:
    """Long values and per-column quartiles / fences (exact, linear interpolation)."""
    spark = df.sparkSession
    long = long_values(df, cols, list(extra))
    values = long.select("column_name", "value")
    probabilities = [0.25, 0.5, 0.75]
    summary = _quantile_summary(values, probabilities)
    q = interpolated_quantiles(values, summary, probabilities)
    rows = []
    for c in cols:
        if c not in summary:
            rows.append((c, *[None] * 6))
            continue
        q1, med, q3 = q[(c, 0.25)], q[(c, 0.5)], q[(c, 0.75)]
        iqr = q3 - q1
        rows.append((c, q1, med, q3, iqr, q1 - 1.5 * iqr, q3 + 1.5 * iqr))
    fences = spark.createDataFrame(
        rows,
        "column_name string, q1 double, median double, q3 double, iqr double, "
        "lower_fence double, upper_fence double",
    )
    return long, fences


def box_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Quartiles, IQR, fences, whiskers and outlier count per column, as drawn in a box plot."""
    long, fences = box_statistics(df, cols)
    # One row per column: a broadcast of bounded size.
    marked = long.join(F.broadcast(fences), "column_name")
    inside_lo = F.col("value") >= F.col("lower_fence")
    inside_hi = F.col("value") <= F.col("upper_fence")
    whiskers = marked.groupBy("column_name").agg(
        F.min(F.when(inside_lo, F.col("value"))).alias("lower_whisker"),
        F.max(F.when(inside_hi, F.col("value"))).alias("upper_whisker"),
        F.count_if(~(inside_lo & inside_hi)).alias("outliers"),
    )
    return fences.join(whiskers, "column_name", "left").select(
        "column_name",
        "q1",
        "median",
        "q3",
        "iqr",
        "lower_fence",
        "upper_fence",
        "lower_whisker",
        "upper_whisker",
        F.coalesce("outliers", F.lit(0)).cast("long").alias("outliers"),
    )


def outlier_rows(df: DataFrame, cols: list[str], key: str = "TransactionId") -> DataFrame:
    """Every (column, row) whose value lies strictly outside that column's box-plot fences."""
    long, fences = box_statistics(df, cols, [key])
    marked = long.join(F.broadcast(fences.select("column_name", "lower_fence", "upper_fence")), "column_name")
    return marked.filter(
        (F.col("value") < F.col("lower_fence")) | (F.col("value") > F.col("upper_fence"))
    ).select("column_name", key, "value")


__all__ = [
    "approx_distinct_counts",
    "approx_quantiles",
    "binned_density_estimate",
    "box_summary",
    "correlation_matrix",
    "density_estimate",
    "describe_numeric",
    "distinct_counts",
    "duplicate_count",
    "histogram",
    "missing_counts",
    "outlier_rows",
    "table_overview",
    "value_counts",
]

"""Fitted feature stages as ``pyspark.ml`` estimators and transformers.

Each stage keeps its fitted state (vocabularies, statistics) in JSON-valued
Params, so a ``PipelineModel`` made of them saves and loads with MLlib's own
persistence and applies the frozen state to later data without refitting.
Fitting collects one row of statistics, or the categories that become columns; text ranks
are kept as a table and joined. Everything else is a projection of built-in expressions.

MLlib's own ``StandardScaler`` (sample std, no centring by default),
``MinMaxScaler`` (constant maps to 0.5) and ``OneHotEncoder`` (a vector, drops
the last category by default) compute something different, hence these stages.
"""

from __future__ import annotations

import json

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasInputCols, HasOutputCol, HasOutputCols
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable, DefaultParamsWriter
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from sparkrisk.config import materialize, run_dir
from sparkrisk.functions import nan_to_null
from sparkrisk.operators.aggregates import customer_aggregates
from sparkrisk.operators.running import totals_before
from sparkrisk.operators.skew import join_per_key
from sparkrisk.schema import AGGREGATE_COLUMNS

#: Column that counts the rows of a customer.
ROW_COUNT = "__rows"


def _numeric(df: DataFrame, c: str) -> Column:
    dtype = df.schema[c].dataType
    col = F.col(f"`{c}`").cast("double")
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return nan_to_null(col)
    return col


class _Stage(Params):
    statsJson = Param(
        Params._dummy(), "statsJson", "fitted state as JSON", typeConverter=TypeConverters.toString
    )

    def _stats(self):
        return json.loads(self.getOrDefault(self.statsJson))


# ---------------------------------------------------------------- scalers


class _ScalerParams(HasInputCols, HasOutputCols):
    """Columns to scale; an estimator without any scales every numeric column in place."""

    def _chosen(self, df: DataFrame) -> tuple[list[str], list[str]]:
        """The input and output columns for fitting on ``df``."""
        if self.isDefined(self.inputCols):
            return self.getInputCols(), self._outputs()
        numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, T.NumericType)]
        return numeric, numeric

    def _outputs(self) -> list[str]:
        if self.isDefined(self.outputCols) and self.getOutputCols():
            return self.getOutputCols()
        return self.getInputCols()


class MeanStdScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Standardise to (x - mean) / population std, fitted over non-missing values.

    A column with zero spread maps to 0; null or NaN maps to null. Output
    columns default to the input columns (replaced in place).
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MeanStdScalerModel":
        cols, outputs = self._chosen(df)
        row = df.agg(
            *[F.avg(_numeric(df, c)).alias(f"m{i}") for i, c in enumerate(cols)],
            *[F.stddev_pop(_numeric(df, c)).alias(f"s{i}") for i, c in enumerate(cols)],
        ).first()
        stats = {c: [row[f"m{i}"], row[f"s{i}"]] for i, c in enumerate(cols)}
        return MeanStdScalerModel(
            inputCols=cols, outputCols=outputs, statsJson=json.dumps(stats)
        )


class MeanStdScalerModel(Model, _ScalerParams, _Stage, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, statsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self._stats()
        exprs = {}
        for c, out in zip(self.getInputCols(), self._outputs()):
            mean, std = stats[c]
            x = _numeric(df, c)
            if mean is None:
                exprs[out] = F.lit(None).cast("double")
            elif not std:
                exprs[out] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[out] = (x - F.lit(mean)) / F.lit(std)
        return df.withColumns(exprs)


class MinMaxScaler(Estimator, _ScalerParams, DefaultParamsReadable, DefaultParamsWritable):
    """Rescale to (x - min) / (max - min), fitted over non-missing values, not clipped.

    A constant column maps to 0; null or NaN maps to null.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "MinMaxScalerModel":
        cols, outputs = self._chosen(df)
        row = df.agg(
            *[F.min(_numeric(df, c)).alias(f"lo{i}") for i, c in enumerate(cols)],
            *[F.max(_numeric(df, c)).alias(f"hi{i}") for i, c in enumerate(cols)],
        ).first()
        stats = {c: [row[f"lo{i}"], row[f"hi{i}"]] for i, c in enumerate(cols)}
        return MinMaxScalerModel(
            inputCols=cols, outputCols=outputs, statsJson=json.dumps(stats)
        )


class MinMaxScalerModel(Model, _ScalerParams, _Stage, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, outputCols=None, statsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        stats = self._stats()
        exprs = {}
        for c, out in zip(self.getInputCols(), self._outputs()):
            lo, hi = stats[c]
            x = _numeric(df, c)
            if lo is None:
                exprs[out] = F.lit(None).cast("double")
            elif hi == lo:
                exprs[out] = F.when(x.isNotNull(), F.lit(0.0))
            else:
                exprs[out] = (x - F.lit(lo)) / F.lit(hi - lo)
        return df.withColumns(exprs)


# ---------------------------------------------------------------- encoders


NORMALIZERS = {
    "none": lambda c: c,
    "trim_lower": lambda c: F.lower(F.regexp_replace(c, r"^\s+|\s+$", "")),
}


class _IndicatorParams(HasInputCols):
    normalize = Param(
        Params._dummy(),
        "normalize",
        "how values are compared: 'none' or 'trim_lower' (text trimmed and lower-cased)",
        typeConverter=TypeConverters.toString,
    )

    def __init__(self):
        super().__init__()
        self._setDefault(normalize="none")


def _distinct_sorted(df: DataFrame, expr: Column) -> list:
    """Distinct values in order; each becomes a column, so they fit the driver if the result can exist."""
    values = df.select(expr.alias("v")).where(F.col("v").isNotNull()).distinct()
    return sorted(r[0] for r in values.collect())


class IndicatorEncoder(Estimator, _IndicatorParams, DefaultParamsReadable, DefaultParamsWritable):
    """Replace each input column by one 0.0/1.0 column ``<col>_<value>`` per category.

    Categories are the column's distinct non-null values in ascending order
    (after ``normalize``), unless given up front in ``categoriesJson``. A null or
    unseen value gives all zeros. New columns follow the remaining ones.
    """

    categoriesJson = Param(
        Params._dummy(),
        "categoriesJson",
        "fixed categories per column as JSON; fitted when unset",
        typeConverter=TypeConverters.toString,
    )

    @keyword_only
    def __init__(self, *, inputCols=None, normalize="none", categoriesJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "IndicatorEncoderModel":
        norm = NORMALIZERS[self.getOrDefault(self.normalize)]
        if self.isDefined(self.categoriesJson) and self.getOrDefault(self.categoriesJson):
            cats = json.loads(self.getOrDefault(self.categoriesJson))
        else:
            cats = {c: _distinct_sorted(df, norm(F.col(f"`{c}`"))) for c in self.getInputCols()}
        for c, values in cats.items():
            names = [f"{c}_{v}".lower() for v in values]
            if len(set(names)) != len(names):
                raise ValueError(f"categories of {c} give column names that differ only by case")
        return IndicatorEncoderModel(
            inputCols=self.getInputCols(),
            normalize=self.getOrDefault(self.normalize),
            statsJson=json.dumps(cats),
        )


class IndicatorEncoderModel(Model, _IndicatorParams, _Stage, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, normalize="none", statsJson=None):
        super().__init__()
        self._set(**self._input_kwargs)

    def categories(self) -> dict:
        return self._stats()

    def _transform(self, df: DataFrame) -> DataFrame:
        norm = NORMALIZERS[self.getOrDefault(self.normalize)]
        cats = self._stats()
        keep = [F.col(f"`{c}`") for c in df.columns if c not in cats]
        added = []
        for c, values in cats.items():
            v = norm(F.col(f"`{c}`"))
            for cat in values:
                added.append(
                    F.when(v == F.lit(cat), F.lit(1.0)).otherwise(F.lit(0.0)).alias(f"{c}_{cat}")
                )
        return df.select(*keep, *added)


class TextRankEncoder(Estimator, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Code a column by the 0-based rank of its value's text among the fitted values.

    Values are compared as text, so numbers order as 1 < 10 < 2. Null stays
    null. ``handleInvalid`` decides what an unseen value does: 'error' fails the
    job, 'keep' gives null. The input column is dropped. The vocabulary is a table, so it may
    have any size.
    """

    handleInvalid = Param(
        Params._dummy(), "handleInvalid", "'error' or 'keep'", typeConverter=TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "TextRankEncoderModel":
        text = F.col(f"`{self.getInputCol()}`").cast("string").alias("text")
        values = df.select(text).where(F.col("text").isNotNull()).distinct()
        ranked = totals_before(values.select(F.lit(0).alias("all"), "text", F.lit(1).alias("one")), "all", [F.asc("text")], ["one"])
        folder = run_dir(df.sparkSession, "text_ranks")
        ranked.select("text", F.col("one_before").cast("long").alias("code")).write.parquet(folder)
        return TextRankEncoderModel(
            inputCol=self.getInputCol(),
            outputCol=self.getOutputCol(),
            handleInvalid=self.getOrDefault(self.handleInvalid),
        ).with_vocabulary(folder)


class _WithVocabulary(DefaultParamsWriter):
    """Saves a stage's vocabulary table beside its parameters."""

    def saveImpl(self, path: str) -> None:
        super().saveImpl(path)
        self.instance.vocabulary().write.parquet(f"{path}/vocabulary")


class TextRankEncoderModel(Model, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    handleInvalid = Param(
        Params._dummy(), "handleInvalid", "'error' or 'keep'", typeConverter=TypeConverters.toString
    )

    @keyword_only
    def __init__(self, *, inputCol=None, outputCol=None, handleInvalid="error"):
        super().__init__()
        self._setDefault(handleInvalid="error")
        self._set(**self._input_kwargs)

    def with_vocabulary(self, path: str) -> "TextRankEncoderModel":
        self._path = path
        return self

    def vocabulary(self) -> DataFrame:
        """The fitted values (``text``) and their codes."""
        return SparkSession.active().read.schema("text string, code long").parquet(self._path)

    def write(self) -> DefaultParamsWriter:
        return _WithVocabulary(self)

    @classmethod
    def load(cls, path: str) -> "TextRankEncoderModel":
        return super().load(path).with_vocabulary(f"{path}/vocabulary")

    def _transform(self, df: DataFrame) -> DataFrame:
        c, out = self.getInputCol(), self.getOutputCol()
        text = F.col(f"`{c}`").cast("string")
        known = self.vocabulary().select(F.col("text").alias("__text"), F.col("code").alias("__code"))
        # Spark sends the table to all tasks while it is small, and exchanges both sides beyond.
        joined = df.join(known, text == F.col("__text"), "left")
        code = F.col("__code")
        if self.getOrDefault(self.handleInvalid) == "error":
            unseen = F.raise_error(F.concat(F.lit(f"unseen value in {c}: "), text)).cast("long")
            code = F.when(text.isNotNull() & code.isNull(), unseen).otherwise(code)
        return joined.withColumn(out, code).drop("__text", "__code", *([c] if c != out else []))


# ---------------------------------------------------------------- transformers


class DateParts(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replace an event-time column with hour, day of month, month and year."""

    @keyword_only
    def __init__(self, *, inputCol="TransactionStartTime"):
        super().__init__()
        self._setDefault(inputCol="TransactionStartTime")
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        from sparkrisk.operators.cleaning import date_features

        return date_features(df, self.getInputCol())


class _AggregateParams(HasInputCols):
    keyCol = Param(Params._dummy(), "keyCol", "customer key", typeConverter=TypeConverters.toString)
    amountCol = Param(Params._dummy(), "amountCol", "amount", typeConverter=TypeConverters.toString)

    def _customers(self, df: DataFrame) -> DataFrame:
        """One row per customer: the four aggregates and the number of rows."""
        return customer_aggregates(df, self.getOrDefault(self.keyCol), self.getOrDefault(self.amountCol), rows=ROW_COUNT)


class ScaledCustomerAggregates(Estimator, _AggregateParams, DefaultParamsReadable, DefaultParamsWritable):
    """Append per-customer amount aggregates, and standardise them and ``inputCols`` over all rows.

    The aggregates are those of the table being transformed; only the scaling is learnt. Fitting
    weighs each customer by its rows instead of joining the aggregates to them.
    """

    @keyword_only
    def __init__(self, *, inputCols=None, keyCol="CustomerId", amountCol="Amount"):
        super().__init__()
        self._setDefault(keyCol="CustomerId", amountCol="Amount")
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ScaledCustomerAggregatesModel":
        stats = MeanStdScaler(inputCols=self.getInputCols()).fit(df)._stats()
        weight = F.col(ROW_COUNT)
        customers = materialize(self._customers(df))
        means = customers.agg(
            *[F.try_divide(F.sum(F.col(c) * weight), F.sum(F.when(F.col(c).isNotNull(), weight))).alias(c) for c in AGGREGATE_COLUMNS]
        ).first()
        # Squares of deviations from the known mean: no cancellation, and exactly 0 without spread.
        spreads = customers.agg(
            *[
                F.sqrt(
                    F.try_divide(
                        F.sum(F.pow(F.col(c) - F.lit(means[c]).cast("double"), 2) * weight),
                        F.sum(F.when(F.col(c).isNotNull(), weight)),
                    )
                ).alias(c)
                for c in AGGREGATE_COLUMNS
            ],
            *[(F.min(c) == F.max(c)).alias(f"one_{c}") for c in AGGREGATE_COLUMNS],
        ).first()
        stats |= {c: [means[c], 0.0 if spreads[f"one_{c}"] else spreads[c]] for c in AGGREGATE_COLUMNS}
        return ScaledCustomerAggregatesModel(
            inputCols=self.getInputCols(),
            keyCol=self.getOrDefault(self.keyCol),
            amountCol=self.getOrDefault(self.amountCol),
            statsJson=json.dumps(stats),
        )


class ScaledCustomerAggregatesModel(Model, _AggregateParams, _Stage, DefaultParamsReadable, DefaultParamsWritable):
    @keyword_only
    def __init__(self, *, inputCols=None, keyCol="CustomerId", amountCol="Amount", statsJson=None):
        super().__init__()
        self._setDefault(keyCol="CustomerId", amountCol="Amount")
        self._set(**self._input_kwargs)
        self._labels = None

    def with_labels(self, labels: DataFrame) -> "ScaledCustomerAggregatesModel":
        """The same stage, also appending the columns of a table with one row per customer."""
        other = self.copy()
        other._labels = labels
        return other

    def _transform(self, df: DataFrame) -> DataFrame:
        key, stats = self.getOrDefault(self.keyCol), self._stats()

        def scaled(columns: list[str], table: DataFrame) -> DataFrame:
            own = json.dumps({c: stats[c] for c in columns})
            return MeanStdScalerModel(inputCols=columns, outputCols=columns, statsJson=own).transform(table)

        customers = self._customers(df)
        if self._labels is not None:
            customers = customers.join(self._labels, key, "left")
        # The customers are few next to the rows, so they are scaled before the join.
        customers = materialize(scaled(AGGREGATE_COLUMNS, customers))
        return scaled(self.getInputCols(), join_per_key(df, customers, key, weight=ROW_COUNT))


class SelectColumns(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Project to a fixed list of ``name:type`` columns, casting each.

    Columns named in ``optional`` are kept too where the table has them.
    """

    columnsJson = Param(
        Params._dummy(), "columnsJson", "[[name, type], ...] as JSON", typeConverter=TypeConverters.toString
    )
    optional = Param(
        Params._dummy(), "optional", "columns to keep if present", typeConverter=TypeConverters.toListString
    )

    @keyword_only
    def __init__(self, *, columnsJson=None, optional=None):
        super().__init__()
        self._setDefault(optional=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = json.loads(self.getOrDefault(self.columnsJson))
        more = [c for c in self.getOrDefault(self.optional) if c in df.columns]
        return df.select(*[F.col(f"`{n}`").cast(t).alias(n) for n, t in cols], *more)

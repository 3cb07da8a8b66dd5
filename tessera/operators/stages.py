"""The learned operators as ``pyspark.ml`` stages, for use in a ``Pipeline``.

Each estimator runs one aggregate in ``_fit`` and returns a model whose fitted
state is kept in Params, so models save and load with Spark's default
readers and writers. Transforms are literal Column expressions (the SVM
included), so a fitted pipeline is one projection Catalyst can fold into the
scan.

    pipeline = Pipeline(stages=[
        MeanImputerStage(inputCols=["age"]),
        StandardScalerStage(inputCols=FEATURES),
        FeatureArray(inputCols=FEATURES, outputCol="features"),
        LinearSvm(maxIter=3, stepSize=50.0, regParam=1.0),
    ])
    model = pipeline.fit(train)
    scored = model.transform(new_rows)
"""

from __future__ import annotations

import numpy as np
from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import (HasFeaturesCol, HasInputCol, HasInputCols, HasLabelCol,
                                     HasMaxIter, HasOutputCol, HasPredictionCol, HasRegParam,
                                     HasStepSize)
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import features, svm


class _Stage(DefaultParamsReadable, DefaultParamsWritable):
    pass


class MeanImputerModel(Model, HasInputCols, _Stage):
    fills = Param(Params._dummy(), "fills", "fill value per input column",
                  typeConverter=TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        m = features.MeanImputer(dict(zip(self.getInputCols(), self.getOrDefault(self.fills))))
        return m.transform(df)


class MeanImputerStage(Estimator, HasInputCols, _Stage):
    """Fill nulls with the mean of the present values at fit time."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MeanImputerModel:
        m = features.MeanImputer.fit(df, self.getInputCols())
        model = MeanImputerModel()
        model._set(inputCols=self.getInputCols(),
                   fills=[m.means[c] for c in self.getInputCols()])
        return model


class StandardScalerModel(Model, HasInputCols, _Stage):
    means = Param(Params._dummy(), "means", "mean per input column",
                  typeConverter=TypeConverters.toListFloat)
    stddevs = Param(Params._dummy(), "stddevs", "sample deviation per column (0 if undefined)",
                    typeConverter=TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()
        m = features.StandardScaler(dict(zip(cols, self.getOrDefault(self.means))),
                                    dict(zip(cols, self.getOrDefault(self.stddevs))))
        return m.transform(df)


class StandardScalerStage(Estimator, HasInputCols, _Stage):
    """(x - mean) / sample deviation per column; constant columns become 0."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> StandardScalerModel:
        m = features.StandardScaler.fit(df, self.getInputCols())
        cols = self.getInputCols()
        model = StandardScalerModel()
        model._set(inputCols=cols, means=[m.means[c] or 0.0 for c in cols],
                   stddevs=[m.stddevs[c] or 0.0 for c in cols])
        return model


class MinMaxScalerModel(Model, HasInputCols, _Stage):
    mins = Param(Params._dummy(), "mins", "minimum per input column (NaN if none)",
                 typeConverter=TypeConverters.toListFloat)
    maxs = Param(Params._dummy(), "maxs", "maximum per input column (NaN if none)",
                 typeConverter=TypeConverters.toListFloat)

    def _transform(self, df: DataFrame) -> DataFrame:
        cols = self.getInputCols()

        def back(v):
            return None if v != v else v
        m = features.MinMaxScaler(
            {c: back(v) for c, v in zip(cols, self.getOrDefault(self.mins))},
            {c: back(v) for c, v in zip(cols, self.getOrDefault(self.maxs))})
        return m.transform(df)


class MinMaxScalerStage(Estimator, HasInputCols, _Stage):
    """(x - min) / (max - min) per column; 0 where max = min; no clipping."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> MinMaxScalerModel:
        m = features.MinMaxScaler.fit(df, self.getInputCols())
        cols = self.getInputCols()
        nan = float("nan")
        model = MinMaxScalerModel()
        model._set(inputCols=cols,
                   mins=[nan if m.mins[c] is None else m.mins[c] for c in cols],
                   maxs=[nan if m.maxs[c] is None else m.maxs[c] for c in cols])
        return model


class CategoryIndicatorsModel(Model, HasInputCol, _Stage):
    vocabulary = Param(Params._dummy(), "vocabulary", "values seen at fit time, sorted",
                       typeConverter=TypeConverters.toListString)

    def _transform(self, df: DataFrame) -> DataFrame:
        return features.OneHotVocabulary(self.getInputCol(),
                                         self.getOrDefault(self.vocabulary)).transform(df)


class CategoryIndicators(Estimator, HasInputCol, _Stage):
    """One ``<column>_<value>`` indicator per value seen at fit time, none dropped."""

    @keyword_only
    def __init__(self, *, inputCol: str | None = None):
        super().__init__()
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> CategoryIndicatorsModel:
        m = features.OneHotVocabulary.fit(df, self.getInputCol())
        model = CategoryIndicatorsModel()
        model._set(inputCol=self.getInputCol(), vocabulary=m.vocabulary)
        return model


class FeatureArray(Transformer, HasInputCols, HasOutputCol, _Stage):
    """Concatenate numeric columns into one array<double> column, in order."""

    @keyword_only
    def __init__(self, *, inputCols: list[str] | None = None, outputCol: str = "features"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return df.withColumn(self.getOutputCol(), features.assemble(self.getInputCols()))


class LinearSvmModel(Model, HasFeaturesCol, HasPredictionCol, _Stage):
    weights = Param(Params._dummy(), "weights", "fitted weights, no intercept",
                    typeConverter=TypeConverters.toListFloat)
    marginCol = Param(Params._dummy(), "marginCol", "output column for w.x",
                      typeConverter=TypeConverters.toString)

    def _transform(self, df: DataFrame) -> DataFrame:
        w = self.getOrDefault(self.weights)
        x = F.col(self.getFeaturesCol())
        margin = None
        for i, v in enumerate(w):
            term = F.lit(float(v)) * x[i]
            margin = term if margin is None else margin + term
        margin = margin if margin is not None else F.lit(0.0)
        return (df.withColumn(self.getOrDefault(self.marginCol), margin)
                .withColumn(self.getPredictionCol(),
                            F.when(F.col(self.getOrDefault(self.marginCol)) > 0, F.lit(1))
                            .otherwise(F.lit(0))))


class LinearSvm(Estimator, HasFeaturesCol, HasLabelCol, HasPredictionCol, HasMaxIter,
                HasStepSize, HasRegParam, _Stage):
    """Binary linear SVM by full-batch subgradient descent (see ``operators.svm``).

    Reads an array<double> features column and a 0/1 label.
    """

    @keyword_only
    def __init__(self, *, featuresCol: str = "features", labelCol: str = "label",
                 predictionCol: str = "prediction", maxIter: int = 3, stepSize: float = 50.0,
                 regParam: float = 1.0):
        super().__init__()
        self._setDefault(maxIter=3, stepSize=50.0, regParam=1.0)
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> LinearSvmModel:
        width = len(df.select(self.getFeaturesCol()).first()[0])
        cols = [f"_x{i}" for i in range(width)]
        x = F.col(self.getFeaturesCol())
        rows = df.select((2 * F.col(self.getLabelCol()).cast("double") - 1).alias("y"),
                         *[x[i].alias(c) for i, c in enumerate(cols)]).cache()
        try:
            w, _ = svm.train(rows, cols, self.getMaxIter(), self.getStepSize(),
                             self.getRegParam())
        finally:
            rows.unpersist()
        model = LinearSvmModel()
        model._set(featuresCol=self.getFeaturesCol(), predictionCol=self.getPredictionCol(),
                   weights=[float(v) for v in np.asarray(w)], marginCol="margin")
        return model

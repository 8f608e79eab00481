"""Pipeline stages that can be saved with a model and loaded in another session."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCols, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.models.clustering import assign


class NearestCentre(Transformer, HasInputCols, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Standardises columns with learned means and deviations and adds the number of the nearest centre
    (``cluster``, unless another name is set).

    A row with a null in one of the columns gets a null.
    """

    means = Param(Params._dummy(), "means", "mean of each column", TypeConverters.toListFloat)
    deviations = Param(Params._dummy(), "deviations", "standard deviation of each column", TypeConverters.toListFloat)
    centres = Param(Params._dummy(), "centres", "standardised columns of each centre", TypeConverters.toList)

    @keyword_only
    def __init__(self, *, inputCols: Sequence[str] | None = None, outputCol: str | None = None,
                 means: Sequence[float] | None = None, deviations: Sequence[float] | None = None,
                 centres: Sequence[Sequence[float]] | None = None):
        super().__init__()
        self._setDefault(outputCol="cluster")
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        columns = self.getInputCols()
        scaled = [f"_{self.uid}_{i}" for i in range(len(columns))]
        rows = dataset.withColumns({
            name: (F.col(c).cast("double") - mean) / sd if sd else F.col(c) * 0.0 for name, c, mean, sd in
            zip(scaled, columns, self.getOrDefault(self.means), self.getOrDefault(self.deviations))})
        known = ~F.greatest(*[F.col(c).isNull() for c in scaled]) if len(scaled) > 1 else F.col(scaled[0]).isNotNull()
        placed = assign(rows, scaled, self.getOrDefault(self.centres), self.getOutputCol())
        return placed.withColumn(self.getOutputCol(), F.when(known, F.col(self.getOutputCol()))).drop(*scaled)

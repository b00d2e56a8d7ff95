"""ML pipeline stages of the detector.

``TextFeaturizer`` adds the seven text feature columns with native
expressions.  It is a plain ``Transformer`` with saved params, so a
``PipelineModel`` holding it can be written and loaded like any other and
training and scoring always featurize identically.
"""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from lurelens.functions.text import text_feature_columns


class TextFeaturizer(Transformer, HasInputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Adds text_cleaned, the three keyword scores, text_length, caps_ratio
    and words_array computed from ``inputCol``."""

    lexicon = Param(Params._dummy(), "lexicon", "keyword lexicon preset ('default' or 'extended')",
                    typeConverter=TypeConverters.toString)

    def __init__(self, inputCol: str = "text", lexicon: str = "default") -> None:
        super().__init__()
        self._setDefault(inputCol="text", lexicon="default")
        self._set(inputCol=inputCol, lexicon=lexicon)

    def getLexicon(self) -> str:
        return self.getOrDefault(self.lexicon)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(text_feature_columns(self.getInputCol(), self.getLexicon()))

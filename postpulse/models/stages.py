"""Text stages for MLlib pipelines.

These wrap the column expressions of :mod:`postpulse.functions.text` as
pipeline stages, so that a saved ``PipelineModel`` carries its own cleaning
and tokenizing and a scoring job needs nothing but the model folder. They
save and load with the rest of the pipeline.
"""

from __future__ import annotations

from pyspark import keyword_only
from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasInputCol, HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postpulse.functions import text as tx


class TrainingCleaner(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies the training cleaner (links to URL, no @/# words, no . , ;, 't to not)."""

    literal = Param(Params._dummy(), "literal", "keep the link quirk of the older cleaner", typeConverter=TypeConverters.toBoolean)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "clean_text", literal: bool = False):
        super().__init__()
        self._setDefault(literal=False)
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        cleaned = tx.clean_training_text(F.col(self.getInputCol()), self.getOrDefault(self.literal))
        return dataset.withColumn(self.getOutputCol(), cleaned)


class AsciiTokenizer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Lower-cased maximal runs of ASCII letters, digits and underscore; null text gives []."""

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "tokens"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(self.getOutputCol(), tx.ascii_tokens(F.col(self.getInputCol())))


class SubstringRewriter(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Applies ordered literal replacement rules to a text column."""

    finds = Param(Params._dummy(), "finds", "strings to find, in rule order", typeConverter=TypeConverters.toListString)
    replacements = Param(Params._dummy(), "replacements", "replacement for each find", typeConverter=TypeConverters.toListString)

    @keyword_only
    def __init__(self, inputCol: str = "text", outputCol: str = "rewritten", finds: list[str] | None = None, replacements: list[str] | None = None):
        super().__init__()
        self._setDefault(finds=[], replacements=[])
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        rules = list(zip(self.getOrDefault(self.finds), self.getOrDefault(self.replacements)))
        return dataset.withColumn(self.getOutputCol(), tx.replace_substrings(F.col(self.getInputCol()), rules))


class PorterStemmer(Transformer, HasInputCol, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces each token by its Porter (1980) stem."""

    @keyword_only
    def __init__(self, inputCol: str = "tokens", outputCol: str = "stems"):
        super().__init__()
        self._set(**self._input_kwargs)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        from postpulse.functions.stemming import stem_tokens

        return dataset.withColumn(self.getOutputCol(), stem_tokens(F.col(self.getInputCol())))

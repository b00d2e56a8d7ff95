"""Sentiment inference over page texts with a caller-supplied model.

Texts are encoded into subword ids by an Arrow-batched UDF with the
vocabulary shipped once per task; the model runs through MLlib's
``predict_batch_udf``, which loads it once per Python worker and feeds it
fixed-size batches.  The label is a native expression over the two logits.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.ml.functions import predict_batch_udf
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lurelens.functions import subword as _subword

cloudpickle.register_pickle_by_value(_subword)

# A vocabulary larger than this is not shipped to executors.
MAX_VOCAB_ENTRIES = 2_000_000
DEFAULT_MODEL_VERSION = "seqcls-2026.01"


def sentiment_label(logits: Column | str) -> Column:
    """'Positive' when the second logit is strictly greater than the first,
    else 'Negative' (ties included); NULL logits give NULL."""
    lg = F.col(logits) if isinstance(logits, str) else logits
    first, second = F.try_element_at(lg, F.lit(1)), F.try_element_at(lg, F.lit(2))
    return F.when(first.isNull() | second.isNull(), F.lit(None).cast("string")) \
        .when(second > first, F.lit("Positive")).otherwise(F.lit("Negative"))


def vocabulary_map(vocab_df: DataFrame, token_col: str = "token", id_col: str = "token_id") -> dict[str, int]:
    """The subword vocabulary as a dict, after checking its size."""
    entries = vocab_df.count()
    if entries > MAX_VOCAB_ENTRIES:
        raise ValueError(f"subword vocabulary has {entries} entries; at most {MAX_VOCAB_ENTRIES} "
                         "can be shipped to executors")
    return {r[token_col]: int(r[id_col]) for r in vocab_df.select(token_col, id_col).collect()}


def encoder(vocab: dict[str, int], max_length: int = 512):
    """A pandas UDF text -> array<int> of subword ids."""
    for special in (_subword.CLS, _subword.SEP, _subword.UNK):
        if special not in vocab:
            raise ValueError(f"subword vocabulary lacks {special}")

    @F.pandas_udf(T.ArrayType(T.IntegerType()))
    def _encode(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: _subword.encode(t, vocab, max_length))

    return _encode


def encode_texts(df: DataFrame, vocab: dict[str, int], text_col: str = "text",
                 max_length: int = 512) -> DataFrame:
    """Add input_ids ([CLS] pieces [SEP], at most ``max_length``) and an
    all-ones attention_mask of the same length."""
    ids = encoder(vocab, max_length)(F.col(text_col))
    return (df.withColumn("input_ids", ids)
            .withColumn("attention_mask", F.transform("input_ids", lambda _: F.lit(1))))


def padded(col: str, length: int, pad_id: int) -> Column:
    """Right-pad an id array to ``length`` with ``pad_id``."""
    c = F.col(col)
    return F.concat(c, F.array_repeat(F.lit(pad_id), F.greatest(F.lit(0), F.lit(length) - F.size(c))))


def sentiment_logits(df: DataFrame, make_predict_fn: Callable, pad_id: int = 0,
                     max_length: int = 512, batch_size: int = 32) -> DataFrame:
    """Add ``logits`` (two floats) from a caller-supplied classifier.

    ``make_predict_fn()`` runs once per Python worker and returns a
    function ``(input_ids, attention_mask) -> ndarray[batch, 2]`` over
    padded int arrays of shape ``[batch, max_length]``.
    """
    classify = predict_batch_udf(make_predict_fn, return_type=T.ArrayType(T.FloatType()),
                                 batch_size=batch_size,
                                 input_tensor_shapes=[[max_length], [max_length]])
    ids = padded("input_ids", max_length, pad_id)
    mask = padded("attention_mask", max_length, 0)
    return df.withColumn("logits", classify(ids, mask))


def onnx_predict_fn(model_path: str, logits_output: str | None = None) -> Callable:
    """A ``make_predict_fn`` for a two-class ONNX sequence classifier whose
    inputs are named input_ids and attention_mask."""

    def make():
        import onnxruntime as ort
        session = ort.InferenceSession(model_path)
        output = logits_output or session.get_outputs()[0].name

        def predict(input_ids: np.ndarray, attention_mask: np.ndarray) -> np.ndarray:
            feeds = {"input_ids": input_ids.astype(np.int64),
                     "attention_mask": attention_mask.astype(np.int64)}
            return np.asarray(session.run([output], feeds)[0], dtype=np.float32)

        return predict

    return make

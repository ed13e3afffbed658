"""MLlib feature vectors: sparse ones from term arrays and a bounded vocabulary, dense ones from named values.

The vocabulary is a table of at most ``max_terms`` rows (a parameter, not a
function of the data size), so it may be brought to the driver once and
shipped to executors inside the transformer, the way ``CountVectorizer``
itself works.  Counting, scaling and normalising then run JVM-side.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizerModel, ElementwiseProduct, Normalizer
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

VECTOR = VectorUDT()


def tfidf_vectorizer(vocabulary: DataFrame, terms_col: str, out: str = "features",
                     max_terms: int = 1_000_000) -> PipelineModel:
    """A fitted pipeline: term array -> counts -> counts * idf -> unit L2 norm.

    ``vocabulary`` holds (term, idf); term order fixes the vector index.
    Raises when the vocabulary is larger than ``max_terms``.
    """
    n = vocabulary.count()
    if n > max_terms:
        raise ValueError(f"vocabulary of {n} terms exceeds max_terms={max_terms}")
    rows = vocabulary.orderBy("term").select("term", "idf").collect()
    terms = [r["term"] for r in rows]
    idf = Vectors.dense([float(r["idf"]) for r in rows])
    counts = CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol="__counts")
    scaled = ElementwiseProduct(scalingVec=idf, inputCol="__counts", outputCol="__scaled")
    unit = Normalizer(p=2.0, inputCol="__scaled", outputCol=out)
    return PipelineModel([counts, scaled, unit])


def drop_vector_temps(df: DataFrame) -> DataFrame:
    return df.drop("__counts", "__scaled")


def sparse_vectors(indices: list[np.ndarray], values: list[np.ndarray], size: int) -> pa.Array:
    """Arrow form of one sparse vector per pair of arrays; ``VECTOR`` is its Spark type."""
    ends = pa.array(np.cumsum([0, *map(len, indices)]), pa.int32())
    lists = [pa.ListArray.from_arrays(ends, pa.array(np.concatenate([*parts, np.zeros(0, kind)]).astype(kind))) for parts, kind in ((indices, np.int32), (values, np.float64))]
    n = len(indices)
    return pa.StructArray.from_arrays([pa.array(np.zeros(n, np.int8)), pa.array(np.full(n, size, np.int32)), *lists], ["type", "size", "indices", "values"])


def dense_vectors(values: DataFrame, id_col: str, names: Sequence[str], absent: float) -> DataFrame:
    """(id, features) from (id, feature, value) rows: values in the order of ``names``, ``absent`` where an id has none.

    Values are placed by number, so the work per id is that of its values, not of values times names.
    """
    numbers = values.sparkSession.createDataFrame(list(enumerate(names)), "k int, feature string")
    parts = (values.join(F.broadcast(numbers), "feature")  # one row per name
             .groupBy(id_col).agg(F.collect_list(F.struct("k", "value")).alias("parts")))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("parts")
            found, x = lists.flatten(), np.full((batch.num_rows, len(names)), absent)
            x[np.repeat(np.arange(batch.num_rows), np.diff(lists.offsets.to_numpy())), found.field("k").to_numpy()] = found.field("value").to_numpy()
            ends = pa.array(np.arange(batch.num_rows + 1, dtype=np.int32) * len(names))
            yield pa.RecordBatch.from_arrays([batch.column(id_col), pa.ListArray.from_arrays(ends, pa.array(x.ravel()))], [id_col, "x"])

    return parts.mapInArrow(run, f"`{id_col}` {values.schema[id_col].dataType.simpleString()}, x array<double>").select(id_col, array_to_vector("x").alias("features"))

"""Arrow UDFs over fetched page bodies.

HTML must be parsed by a real parser, which Spark does not have, so these
are the only Python steps on the page path.  The UDF bodies are built inside
factories and the helper module is shipped by value, so executors need not
have this package installed.
"""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from lurelens.functions import html as _html

cloudpickle.register_pickle_by_value(_html)

_DECODED = T.StructType([T.StructField("charset", T.StringType()), T.StructField("html", T.StringType())])


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _per_page(parse: Callable, result: T.DataType, missing: dict | None = None, pages_at_once: int = 200
              ) -> Callable[[Column], Column]:
    """A UDF that applies ``parse`` to every page; NULL gives ``missing``.

    Only ``pages_at_once`` pages and their results are Python objects at a time, however
    many a batch has, and freed memory is given back after each batch, as Spark keeps
    Python workers.  Marked as not deterministic, the UDF runs once per page: Spark
    would otherwise parse again for a filter on the result.
    """
    kind = to_arrow_type(result)

    def run(pages: pa.Array) -> pa.Array:
        parts = [pa.array([], kind)]
        for start in range(0, len(pages), pages_at_once):
            some = pages.slice(start, pages_at_once).to_pylist()
            parts.append(pa.array([missing if page is None else parse(page) for page in some], kind))
        parsed = pa.concat_arrays(parts)
        parts = some = None
        pa.default_memory_pool().release_unused()
        return parsed

    return F.arrow_udf(run, result).asNondeterministic()


def page_text(body: Column | str) -> Column:
    """Visible text of a binary page body; NULL body gives NULL."""
    return _per_page(_html.body_text, T.StringType())(_col(body))


def page_passages(body: Column | str) -> Column:
    """The text nodes of a binary page body, in order; joined with single spaces they
    are its visible text.  NULL body gives NULL."""
    return _per_page(_html.body_nodes, T.ArrayType(T.StringType()))(_col(body))


def decoded_page(body: Column | str) -> Column:
    """struct(charset, html) of a binary page body; NULL body gives NULLs."""
    decode_body, names = _html.decode_body, _DECODED.names
    return _per_page(lambda b: dict(zip(names, decode_body(b))), _DECODED, dict.fromkeys(names))(_col(body))


def html_text(html: Column | str) -> Column:
    """Visible text of an already-decoded HTML string."""
    return _per_page(_html.visible_text, T.StringType())(_col(html))

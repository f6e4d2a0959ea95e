"""Whole map XML documents: a root element whose depth-1 children are records.

Each document is streamed through the Expat event parser inside an
Arrow-batched ``mapInPandas`` task, which emits one row per depth-1 element
with the same raw shape ``from_xml`` gives for a line (attributes and ordered
tag children), so both ingestion paths share the record logic.  A document
cut off part way yields every element that ended before the cut and is
reported with the parser's error.  Documents are processed in parallel, one
at a time per task, so memory holds one document, never the dataset.
"""

from __future__ import annotations

from collections.abc import Iterator
from xml.parsers import expat

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from poiscope.functions.shipping import ship_by_value
from poiscope.functions.xml import RAW_TAG

ship_by_value(__name__)

_ATTRIBUTES = ["_id", "_lat", "_lon", "_timestamp"]

# Rows produced per element by the parser task: flat columns, tag keys and
# values as parallel arrays.
PARSED_ROWS = T.StructType([
    T.StructField("doc_name", T.StringType()),
    T.StructField("element_no", T.LongType()),
    T.StructField("kind", T.StringType()),
    *[T.StructField(a, T.StringType()) for a in _ATTRIBUTES],
    T.StructField("tag_k", T.ArrayType(T.StringType())),
    T.StructField("tag_v", T.ArrayType(T.StringType())),
    T.StructField("reason", T.StringType()),
    T.StructField("error", T.StringType()),
])

DOCUMENT_STATUS = "_document"

# Parser errors that mean the text stopped before the document was complete.
_CUT_OFF = {expat.errors.codes[m] for m in (expat.errors.XML_ERROR_NO_ELEMENTS, expat.errors.XML_ERROR_UNCLOSED_TOKEN,
                                            expat.errors.XML_ERROR_PARTIAL_CHAR,
                                            expat.errors.XML_ERROR_UNCLOSED_CDATA_SECTION)}


def split_document(text: str) -> tuple[list[tuple[str, dict, list]], str | None, str | None]:
    """Depth-1 elements of a document as ``(name, attributes, tags)`` in order,
    the quarantine reason (``truncated`` when the text ends before the
    document does, ``malformed`` for any other error, None when well formed)
    and the parser's message."""
    elements: list[tuple[str, dict, list]] = []
    state = {"depth": 0, "current": None}

    def start(name, attrs):
        state["depth"] += 1
        if state["depth"] == 2:
            state["current"] = (name, dict(attrs), [])
        elif state["depth"] == 3 and name == "tag" and state["current"] is not None:
            state["current"][2].append((attrs.get("k"), attrs.get("v")))

    def end(name):
        if state["depth"] == 2 and state["current"] is not None:
            elements.append(state["current"])
            state["current"] = None
        state["depth"] -= 1

    parser = expat.ParserCreate()
    parser.StartElementHandler = start
    parser.EndElementHandler = end
    try:
        parser.Parse(text, True)
        return elements, None, None
    except expat.ExpatError as err:
        return elements, "truncated" if err.code in _CUT_OFF else "malformed", str(err)


def _explode_documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for name, text in zip(pdf["doc_name"], pdf["xml"]):
            elements, reason, error = split_document(text if isinstance(text, str) else "")
            for i, (kind, attrs, tags) in enumerate(elements):
                rows.append((name, i, kind, attrs.get("id"), attrs.get("lat"), attrs.get("lon"),
                             attrs.get("timestamp"), [k for k, _ in tags], [v for _, v in tags], None, None))
            rows.append((name, -1, DOCUMENT_STATUS, None, None, None, None, [], [], reason, error))
        yield pd.DataFrame(rows, columns=[f.name for f in PARSED_ROWS.fields])


def document_elements(documents: DataFrame) -> DataFrame:
    """One row per depth-1 element of each document (``kind`` is the element
    name), plus one ``_document`` status row per document carrying the
    quarantine reason and parser message, or NULLs."""
    flat = documents.select("doc_name", "xml").mapInPandas(_explode_documents, PARSED_ROWS)
    tags = F.transform(F.arrays_zip("tag_k", "tag_v"),
                       lambda t: F.struct(t["tag_k"].alias("_k"), t["tag_v"].alias("_v")))
    raw = F.struct(*[F.col(a) for a in _ATTRIBUTES], tags.cast(T.ArrayType(RAW_TAG)).alias("tag"))
    return flat.select("doc_name", "element_no", "kind", raw.alias("_x"), "reason", "error")


def read_map_xml(spark, path: str, row_tag: str = "node", schema: T.StructType | None = None) -> DataFrame:
    """Whole XML files read with Spark's XML source, one row per ``row_tag``
    element.  The source parallelises across files but not within one file."""
    reader = spark.read.option("rowTag", row_tag).option("ignoreSurroundingSpaces", "false")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.xml(path)



"""Link extraction from HTML pages."""

import html
import re
from html.entities import html5

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

_NAME_END = r"(?=[\s/>])"
_VALUE = r"""(?:"[^"]*+"?|'[^']*+'?|[^\s>]*+)"""
_ATTRIBUTE = rf"(?>[^\s/>][^\s/>=]*+(?:\s*+=\s*+{_VALUE})?)"
_ATTRIBUTES = rf"(?:[\s/]++|{_ATTRIBUTE})*+"

# Fully consume every construct that can contain anchor-like text, so a match never starts
# inside a comment, a script or a quoted value. Group 1 captures only for real anchors.
_MARKUP = "(?is)<(?:{})".format(
    "|".join(
        [
            r"!--(?:-?>|.*?(?:--!?>|\z))",
            rf"script{_NAME_END}{_ATTRIBUTES}.*?(?:</script{_NAME_END}|\z)",
            rf"style{_NAME_END}{_ATTRIBUTES}.*?(?:</style{_NAME_END}|\z)",
            rf"a{_NAME_END}(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+"
            rf"href\s*+=\s*+((?>{_VALUE})){_ATTRIBUTES}>",
            rf"/?[a-z][^\s/>]*+{_ATTRIBUTES}",
            r"[!?/][^>]*+",
        ]
    )
)

_QUOTED = r"""(?s)\A(["'])(.*)\1\z"""
_ENTITY = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([A-Za-z0-9]+[;=]?))")


def extract_hrefs(page: Column) -> Column:
    """Extract anchor ``href`` values in document order, without decoding HTML entities."""
    hrefs = array_remove(regexp_extract_all(page, lit(_MARKUP), 1), "")
    return transform(hrefs, lambda value: regexp_replace(value, _QUOTED, "$2"))


def _decode_entity(entity: re.Match) -> str:
    # In attributes, only exact entity names are decoded, so ``?a=1&copy=2`` stays unchanged.
    name = entity.group(1)
    return (
        html.unescape(entity.group())
        if name is None or name in html5
        else entity.group()
    )


def _decode_entities(pages: pa.Array) -> pa.Array:
    values = pages.flatten().dictionary_encode()
    decoded = [
        _ENTITY.sub(_decode_entity, value) for value in values.dictionary.to_pylist()
    ]
    offsets = np.cumsum(np.r_[0, pages.value_lengths().fill_null(0)])
    return pa.ListArray.from_arrays(
        offsets, pa.array(decoded, pa.string()).take(values.indices)
    )


def decode_entities(values: Column) -> Column:
    """Decode HTML entities such as ``&amp;`` and ``&#38;`` in an array, dropping empty results."""
    return array_remove(arrow_udf(_decode_entities, "array<string>")(values), "")

"""Scalar column helpers for text, encodings and ordering."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def mime_base64(data: Column) -> Column:
    """Base64 with '=' padding and a line feed after every complete 76-character run.

    This is the MIME-style line layout that consumers of the documents expect:
    only runs of 76 characters free of padding are terminated, including one
    at the very end.  Accepts binary or string (encoded as UTF-8) input.
    """
    plain = F.regexp_replace(F.base64(data), r"[\r\n]", "")
    return F.regexp_replace(plain, r"([A-Za-z0-9+/]{76})", "$1\n")


def opacity_255(transparency: Column) -> Column:
    """255 - transparency% of 255, rounded half to even as a double; NULL stays NULL."""
    return F.bround(F.lit(255.0) - transparency.cast("double") / 100 * 255, 0).cast("int")


def title_or_identifier(title: Column, identifier: Column) -> Column:
    return F.coalesce(title, identifier)


def sorted_values(arr: Column, keys, value) -> Column:
    """Sort an array by key expressions and return one value expression per element.

    ``keys`` is a list of ``(fn, nulls_last)`` pairs of element -> Column;
    ascending order, NULLs first unless ``nulls_last``.  Runs per row inside
    the JVM, without exploding or shuffling.
    """
    def wrap(e):
        fields = []
        for i, (fn, nulls_last) in enumerate(keys):
            k = fn(e)
            if nulls_last:
                fields.append(k.isNull().alias(f"n{i}"))
            fields.append(k.alias(f"k{i}"))
        fields.append(value(e).alias("v"))
        return F.struct(*fields)

    return F.transform(F.sort_array(F.transform(arr, wrap)), lambda s: s["v"])


def strict_json(text: Column) -> Column:
    """The JSON value that ``text`` holds as a variant, or NULL unless the whole text is one value.

    Spark's parser stops after the first value and ignores what follows.  So the
    text must parse both as the element of an array and as the member of an object:
    nothing can follow a value in both places but their different closing brackets.
    """
    element = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    member = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    return F.when(member.isNotNull(), F.try_variant_get(element, "$[0]", "variant"))


def json_text_valid(text: Column, kind: str) -> Column:
    """True when ``text`` parses as a JSON object (kind 'object') or array (kind 'array').

    Text that repeats a key inside one object, or goes on after the value, does not parse.
    """
    v = strict_json(text)
    prefix = "OBJECT" if kind == "object" else "ARRAY"
    return F.coalesce(v.isNotNull() & F.schema_of_variant(v).startswith(prefix), F.lit(False))

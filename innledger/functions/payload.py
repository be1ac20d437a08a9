"""Reading and writing the flat JSON payloads held in bronze tables.

Bronze rows carry one source line as a flat JSON object.  Loads written by
other tools may hold bare ``NaN`` (not valid JSON) and numbers where text was
expected, so a payload is parsed once into ``map<string,string>`` and every
field is then read from the map:

* a string value gives its content, a number its JSON spelling;
* a missing key, JSON ``null``, bare ``NaN`` and ``''`` give NULL.

Spark prints large or small numbers in exponent form (``1.0100703E7``); such
values are rewritten as plain decimals so identifiers keep their digits.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

PAYLOAD_TYPE = "map<string,string>"

# bare NaN is rendered by the map parser as the quoted text "NaN"
_BARE_NAN = '"NaN"'
_EXPONENT = r"^-?[0-9]+(\.[0-9]+)?[eE][-+]?[0-9]+$"


def parse_payload(raw_json: Column | str) -> Column:
    """Parse a flat JSON object into a string map."""
    return F.from_json(raw_json if isinstance(raw_json, Column) else F.col(raw_json), PAYLOAD_TYPE)


def with_payload(df: DataFrame, raw_json: str = "raw_json", alias: str = "payload") -> DataFrame:
    """Add the parsed payload map as one column, parsed exactly once.

    The parse sits inside a generator, so the optimizer cannot copy the
    ``from_json`` call into pushed-down filters or into every field that
    reads the map.
    """
    return df.select("*", F.explode(F.array(parse_payload(raw_json))).alias(alias))


# Spark's parser respells bare numbers, after which they look like text; so they are quoted first, behind a mark
_MARK = "\u0001"
_STRING = r'"[^"\\]*+(?:\\.[^"\\]*+)*+"'
_BARE_VALUE = (rf"(?s)\G((?:\s*[{{,]\s*{_STRING}\s*:\s*(?:{_STRING}|null|true|false))*+\s*[{{,]\s*{_STRING}\s*:\s*)"
               r"(-?[0-9][0-9.eE+-]*|-?Infinity|NaN)")


def quote_bare_values(raw_json: Column) -> Column:
    """A flat JSON object with its numbers and bare NaN as marked strings, every character kept."""
    return F.regexp_replace(raw_json, _BARE_VALUE, f'$1"{_MARK}$2"')


FIELD_TEXT_SQL = (f"CASE WHEN {{v}} = '' OR {{v}} = '{_MARK}NaN' THEN NULL "
                  f"WHEN startswith({{v}}, '{_MARK}') THEN substring({{v}}, 2) ELSE {{v}} END")


def extract_fields(df: DataFrame, fields: dict[str, str], keep: Sequence[str] = (),
                   raw_json: str = "raw_json") -> DataFrame:
    """Parse each payload once and pull the listed keys out as field text.

    ``fields`` maps an output column to a payload key.  The payload is
    parsed straight into a struct of just those keys (the parser skips the
    rest), renamed by position because payload keys may differ only by case.
    A string gives its content and a number its JSON spelling; a missing key,
    null, bare NaN and '' give NULL (one lambda over the array of fields).  Both steps sit in
    generators, so each runs once per row and the generated code of the
    consuming stage stays small.
    """
    keys = list(dict.fromkeys(fields.values()))
    schema = StructType([StructField(k, StringType()) for k in keys])
    positional = "struct<" + ",".join(f"_f{i}:string" for i in range(len(keys))) + ">"
    parsed = F.from_json(quote_bare_values(F.col(raw_json)), schema, {"allowUnquotedControlChars": "true"}).cast(positional)
    kept = [f"`{c}`" for c in keep]
    raw = df.select(*[F.col(c) for c in keep], F.inline(F.array(parsed)))
    cleaned = ("transform(array(" + ", ".join(f"_f{i}" for i in range(len(keys))) + "), v -> "
               + FIELD_TEXT_SQL.format(v="v") + ")")
    arr = raw.selectExpr(*kept, f"explode(array({cleaned})) AS _fields")
    index = {k: i for i, k in enumerate(keys)}
    return arr.selectExpr(*kept, *[f"_fields[{index[key]}] AS `{name}`" for name, key in fields.items()])


def clean_text(v: Column | str) -> Column:
    """Raw payload value to field text: NULL for null, bare NaN and '';
    numbers printed in exponent form are written back as plain decimals."""
    v = v if isinstance(v, Column) else F.col(v)
    # exponent form back to a plain decimal: 1.0100703E7 -> 10100703.0
    dec = v.try_cast("decimal(38,10)").cast("string")
    plain = F.regexp_replace(F.regexp_replace(dec, r"0+$", ""), r"\.$", ".0")
    fixed = F.when(v.contains("E") & v.rlike(_EXPONENT), F.coalesce(plain, v)).otherwise(v)
    return F.when((v == F.lit(_BARE_NAN)) | (v == F.lit("")), F.lit(None).cast("string")).otherwise(fixed)


def field_text(payload: Column | str, key: str) -> Column:
    """Text of one payload field: NULL when missing, null, NaN or ''."""
    m = payload if isinstance(payload, Column) else F.col(payload)
    return clean_text(m.getItem(key))


def first_field_text(payload: Column | str, keys: Sequence[str]) -> Column:
    """First non-NULL text among alternative spellings of one field."""
    return F.coalesce(*[field_text(payload, k) for k in keys])


# control characters other than LF, CR and TAB, written as \u00xx
_OTHER_CONTROLS = [c for c in range(0x20) if c not in (0x0A, 0x0D, 0x09)]
_OTHER_CONTROL_CLASS = r"[\x00-\x08\x0B\x0C\x0E-\x1F]"


def json_string(c: Column) -> Column:
    """A text value as a JSON string literal, non-ASCII left unescaped."""
    s = F.replace(c, F.lit("\\"), F.lit("\\\\"))
    s = F.replace(s, F.lit('"'), F.lit('\\"'))
    s = F.replace(s, F.lit("\n"), F.lit("\\n"))
    s = F.replace(s, F.lit("\r"), F.lit("\\r"))
    s = F.replace(s, F.lit("\t"), F.lit("\\t"))
    rare = s
    for code in _OTHER_CONTROLS:
        rare = F.replace(rare, F.lit(chr(code)), F.lit(f"\\u{code:04x}"))
    s = F.when(s.rlike(_OTHER_CONTROL_CLASS), rare).otherwise(s)
    return F.concat(F.lit('"'), s, F.lit('"'))


def canonical_json(columns: dict[str, Column]) -> Column:
    """One flat JSON object of text cells with keys sorted by code point.

    Separators are ``", "`` and ``": "``, NULL cells are kept as ``null``
    and non-ASCII text is written as is, so the text (and its hash) does not
    depend on the order of columns in the source file.  The escaping is one
    lambda applied to the array of cells, which keeps the plan small however
    many columns there are.
    """
    keys = sorted(columns)
    key_texts = F.array(*[F.lit(json.dumps(k, ensure_ascii=False) + ": ") for k in keys])
    cells = F.array(*[columns[k].cast("string") for k in keys])
    pairs = F.zip_with(key_texts, cells,
                       lambda k, v: F.concat(k, F.when(v.isNull(), F.lit("null")).otherwise(json_string(v))))
    return F.concat(F.lit("{"), F.array_join(pairs, ", "), F.lit("}"))


def record_hash(raw_json: Column | str) -> Column:
    """Lowercase hex SHA-256 of the payload's UTF-8 bytes."""
    return F.sha2(raw_json if isinstance(raw_json, Column) else F.col(raw_json), 256)

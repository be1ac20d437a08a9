import datetime as dt
import hashlib
import json

from pyspark.sql import functions as F

from innledger.functions import columns as C
from innledger.functions import masks as M
from innledger.functions.payload import canonical_json, clean_text, field_text, parse_payload, record_hash


def one(spark, expr, rows, schema="v string"):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_identifier_forms(spark):
    # made-up registry codes in the spellings payloads carry them
    df = spark.createDataFrame([('{"c": "12345678"}',), ('{"c": 12345678}',), ('{"c": 12345678.0}',),
                                ('{"c": "12345678.0"}',), ('{"c": NaN}',), ('{"c": ""}',)], "j string")
    out = [r[0] for r in df.select(C.normalize_identifier(field_text(parse_payload("j"), "c"))).collect()]
    assert out == ["12345678", "12345678", "12345678", "12345678", None, None]


def test_exponent_numbers_become_plain(spark):
    assert one(spark, clean_text("v"), [("1.0100703E7",), ("1.5E-7",), ("x",), ('"NaN"',), ("",)]) == [
        "10100703.0", "0.00000015", "x", None, None]


def test_lenient_int(spark):
    assert one(spark, C.lenient_int("v"), [("12",), ("12.0",), ("2.5",), ("x",), (None,)]) == [12, 12, None, None, None]
    assert one(spark, C.lenient_int("v", default=0), [("x",), (None,)]) == [0, 0]


def test_decimal_rounds_half_up_and_truncates_staff(spark):
    assert [str(x) for x in one(spark, C.lenient_decimal("v"), [("3991.585",), ("-1.005",), ("x",)])] == [
        "3991.59", "-1.01", "0.00"]
    assert one(spark, C.truncated_int("v"), [("2.9",), ("-2.9",), ("7.0",), ("NaN",)]) == [2, -2, 7, 0]


def test_normalize_text(spark):
    out = one(spark, C.normalize_text("v", lower=True), [("peace",), ("\tSAARE ",), (" ",), (None,), (" x",)])
    assert out == ["peace", "saare", None, None, " x"]


def test_split_parenthetical(spark):
    df = spark.createDataFrame([("Põlva ( Räpina vald )",), ("Harju",), ("A ( b ) ( c )",), (None,)], "v string")
    head, tail = C.split_parenthetical("v")
    assert [tuple(r) for r in df.select(head, tail).collect()] == [
        ("Põlva", "Räpina vald"), ("Harju", "Harju"), ("A", "c"), (None, None)]


def test_business_and_surrogate_keys(spark):
    df = spark.createDataFrame([("a", None), ("10", "Villa"), (None, "x")], "k string, n string")
    assert [r[0] for r in df.select(C.business_key("k", "n")).collect()] == ["a|", "10|Villa", None]
    assert [r[0] for r in df.select(C.surrogate_key("k")).collect()][0] == 57446577476672362
    assert [r[0] for r in df.select(C.surrogate_key("k")).collect()][2] is None


def test_reporting_quarter(spark):
    df = spark.createDataFrame([(dt.date(2025, 1, 1),), (dt.date(2025, 10, 1),), (dt.date(2025, 11, 1),)], "d date")
    assert [r[0] for r in df.select(C.quarter_key(C.reporting_quarter("d"))).collect()] == [20243, 20252, 20253]


def test_masks(spark):
    emails = [("mari@example.com",), ("no-at-sign",), ("",), (None,), ("a@x.example\nbob@y.example",), ("@x",)]
    assert one(spark, M.mask_email("v"), emails) == [
        "m***@example.com", "***", "", None, "a***@y.example", "***"]
    assert one(spark, M.mask_phone("v"), [("+372 555",), ("",)]) == ["+*** ***", ""]
    assert one(spark, M.mask_address("v"), [("Põhja 1",), ("Aa",), (None,)]) == ["Põh****", "Aa", None]


def test_canonical_json_matches_python_encoder(spark):
    # made-up cells with quotes, backslashes, control characters and non-ASCII text
    cells = {"b": 'say "hi"\\', "a": "line1\nline2\r\tend\x01\x0b", "Ü": None, "c": "Põlva ☃"}
    schema = "b string, a string, `Ü` string, c string"
    df = spark.createDataFrame([tuple(cells.values())], schema)
    raw = df.select(canonical_json({k: F.col(f"`{k}`") for k in cells}).alias("j")).first()["j"]
    expected = json.dumps(cells, sort_keys=True, ensure_ascii=False).replace("\\u000b", "\\u000b")
    assert json.loads(raw) == cells
    assert raw == expected
    digest = spark.createDataFrame([(raw,)], "j string").select(record_hash("j")).first()[0]
    assert digest == hashlib.sha256(raw.encode("utf-8")).hexdigest()


def test_json_does_not_depend_on_column_order(spark):
    a = spark.createDataFrame([("1", "2")], "x string, y string").select(
        canonical_json({"x": F.col("x"), "y": F.col("y")})).first()[0]
    b = spark.createDataFrame([("2", "1")], "y string, x string").select(
        canonical_json({"y": F.col("y"), "x": F.col("x")})).first()[0]
    assert a == b == '{"x": "1", "y": "2"}'


def test_period_arithmetic(spark):
    df = spark.createDataFrame([(dt.date(2000, 1, 1), dt.date(2035, 12, 31)), (dt.date(2001, 5, 20), dt.date(2000, 1, 1))],
                               "a date, b date")
    assert [tuple(r) for r in df.select(C.quarters_between("a", "b"), C.month_number("a")).collect()] == [
        (143, 200001), (0, 200105)]


def test_payload_text_is_kept_as_written(spark):
    from innledger.functions.payload import extract_fields

    # made-up payload values: text that looks like numbers, numbers in odd spellings, quotes inside text
    raw = r'{"a": "12E5", "b": 12.50, "c": 10100703.0, "d": NaN, "e": "NaN", "f": "x \": 5, \"g\": 7", "g": -3, "h": null, "i": ""}'
    df = spark.createDataFrame([(raw,)], "raw_json string")
    got = extract_fields(df, {k: k for k in "abcdefghi"}).first()
    assert tuple(got) == ("12E5", "12.50", "10100703.0", None, "NaN", 'x ": 5, "g": 7', "-3", None, None)

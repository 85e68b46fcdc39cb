import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.functions import (
    ORDER_DATE_FORMATS, PRICE_MONTH_FORMATS, calendar_attributes, clean_amount, compose_label, date_format_name,
    is_decimal_text, map_lookup, normalize_space, null_unless_allowed, parse_date, split_variant, strip_weekday,
    substitute, surrogate_key, title_case, to_whole_number,
)
from ledgerloom.operators.modeling import build_calendar, month_spine


def one_col(spark, values, expr):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(expr(F.col("v"))).collect()]


def test_normalize_space_and_title_case(spark):
    vals = ["  zoë's   fitness\thub ", "IRON  sports", None, "red-green outfitters"]
    assert one_col(spark, vals, normalize_space) == ["zoë's fitness hub", "IRON sports", None, "red-green outfitters"]
    assert one_col(spark, vals, lambda c: title_case(normalize_space(c))) == [
        "Zoë's Fitness Hub", "Iron Sports", None, "Red-green Outfitters"]
    assert one_col(spark, ["\u00a0Iron\u00a0 Gym\u2009\u3000Supplies\x0b"], normalize_space) == ["Iron Gym Supplies"]


def test_split_variant_is_greedy_and_trims(spark):
    df = spark.createDataFrame([("Bar Mango (Pack of 6)",), ("Bar (a) Lime (b)",), ("Plain Bar",), (None,)], "v string")
    name, variant = split_variant(F.col("v"))
    got = [tuple(r) for r in df.select(name, variant).collect()]
    assert got == [("Bar Mango", "Pack of 6"), ("Bar", "a) Lime (b"), ("Plain Bar", ""), (None, "")]


def test_substitute_is_ordered_and_case_sensitive(spark):
    got = one_col(spark, ["Trailpeak Protien", "trailpeak"], lambda c: substitute(c, [("Trailpeak", "Fieldmark"), ("Protien", "Protein")]))
    assert got == ["Fieldmark Protein", "trailpeak"]


def test_whole_numbers_and_amounts(spark):
    vals = ["38.0", "38", "-3.7", "+5", "38.4", "12x", "1,5", "n/a", None, " 7 ", "99999999999999999999"]
    assert one_col(spark, vals, to_whole_number) == [38, 38, -3, 5, 38, None, None, None, None, None, None]
    assert one_col(spark, vals, is_decimal_text) == [True, True, True, True, True, False, False, False, False, False, True]
    prices = ["-883", "162", "unknown", "12.7", "123x", None, "--5"]
    assert one_col(spark, prices, clean_amount) == [883, 162, 0, 12, 0, 0, 5]
    assert one_col(spark, prices, lambda c: clean_amount(c, None)) == [883, 162, None, 12, None, None, 5]


def test_order_dates_first_format_wins(spark):
    vals = ["Tuesday, July 01, 2025", "2025/07/01", "01-07-2025", "01/07/2025", "2025-07-01", "07/13/2025",
            "31/02/2025", "3/4/2025", "TBD", None, "July 1, 2025", "05/06/2025"]
    got = one_col(spark, vals, lambda c: parse_date(strip_weekday(c), ORDER_DATE_FORMATS))
    d = dt.date
    assert got == [d(2025, 7, 1)] * 5 + [d(2025, 7, 13), None, None, None, None, None, d(2025, 6, 5)]
    names = one_col(spark, vals, lambda c: date_format_name(strip_weekday(c), ORDER_DATE_FORMATS))
    assert names == ["MMMM dd, yyyy", "yyyy/MM/dd", "dd-MM-yyyy", "dd/MM/yyyy", "yyyy-MM-dd", "MM/dd/yyyy",
                     "unparsed", "unparsed", "unparsed", "null", "unparsed", "dd/MM/yyyy"]


def test_price_months(spark):
    vals = ["2024/03/01", "01/02/2024", "2025-06-01", "01-10-2025", "2024-13-01", "20240301"]
    got = one_col(spark, vals, lambda c: parse_date(F.replace(c, F.lit(" "), F.lit("")), PRICE_MONTH_FORMATS))
    d = dt.date
    assert got == [d(2024, 3, 1), d(2024, 2, 1), d(2025, 6, 1), d(2025, 10, 1), None, None]


def test_surrogate_key_and_labels(spark):
    import hashlib

    assert one_col(spark, ["26744438"], surrogate_key) == [hashlib.sha256(b"26744438").hexdigest()]
    df = spark.createDataFrame([("A", "X"), ("A", None), (None, None)], "n string, c string")
    assert [r[0] for r in df.select(compose_label(["n", "c"])).collect()] == ["A-X", "A", ""]


def test_lookups_and_allow_lists(spark):
    assert one_col(spark, ["a", "b", None], lambda c: map_lookup(c, {"a": "1"})) == ["1", None, None]
    assert one_col(spark, ["Vallon", "Vallonn"], lambda c: null_unless_allowed(c, ["Vallon"])) == ["Vallon", None]


def test_month_spine_and_calendar(spark):
    assert month_spine(spark, "2024-01-01", "2025-12-01").count() == 24
    cal = build_calendar(spark, "2025-07-01", "2025-07-01").collect()[0]
    assert (cal.date_key, cal.year, cal.month_name, cal.month_short_name, cal.quarter, cal.year_quarter) == (
        202507, 2025, "July", "Jul", "Q3", "2025-Q3")
    df = calendar_attributes(spark.createDataFrame([(dt.date(2024, 12, 1),)], "d date"), "d")
    assert df.collect()[0].year_quarter == "2024-Q4"


def _whole_number_by_hand(text):
    """Plain-Python statement of the quantity rule: optional sign, digits, optional
    fraction; the whole part, truncated toward zero."""
    import re

    if text is None or not re.fullmatch(r"[+-]?[0-9]+(\.[0-9]+)?", text):
        return None
    whole = int(text.split(".")[0])
    return whole if -(2 ** 63) <= whole < 2 ** 63 else None


def _date_by_hand(text, formats):
    """Plain-Python statement of the date rule: the first format whose exact shape
    matches and which gives a real date wins."""
    import re

    shapes = {"MMMM dd, yyyy": (r"[A-Za-z]+ [0-9]{2}, [0-9]{4}", "%B %d, %Y"),
              "yyyy/MM/dd": (r"[0-9]{4}/[0-9]{2}/[0-9]{2}", "%Y/%m/%d"),
              "dd-MM-yyyy": (r"[0-9]{2}-[0-9]{2}-[0-9]{4}", "%d-%m-%Y"),
              "dd/MM/yyyy": (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%d/%m/%Y"),
              "yyyy-MM-dd": (r"[0-9]{4}-[0-9]{2}-[0-9]{2}", "%Y-%m-%d"),
              "MM/dd/yyyy": (r"[0-9]{2}/[0-9]{2}/[0-9]{4}", "%m/%d/%Y")}
    if text is None:
        return None
    for f in formats:
        shape, py = shapes[f]
        if re.fullmatch(shape, text):
            try:
                return dt.datetime.strptime(text, py).date()
            except ValueError:
                continue
    return None


def test_quantities_and_dates_agree_with_a_by_hand_statement(spark):
    import random

    rnd = random.Random(11)
    # Made-up dirty quantity texts and date texts, including impossible dates.
    qty = [None, "", "38.0", "-3.7", "+12", "12x", "1,5", " 7", "99999999999999999999", "0.", ".5"]
    qty += ["".join(rnd.choice("0123456789.-+x ") for _ in range(rnd.randint(1, 6))) for _ in range(400)]
    dates = [None, "December 01, 2025", "31/02/2025", "3/4/2025", "2025/12/01", "13/01/2025", "01/13/2025",
             "2025-1-01", "december 01, 2025", "Smarch 01, 2025"]
    for _ in range(400):
        y, m, d = rnd.randint(2024, 2025), rnd.randint(1, 13), rnd.randint(1, 32)
        f = rnd.choice(["%04d/%02d/%02d" % (y, m, d), "%02d-%02d-%04d" % (d, m, y), "%02d/%02d/%04d" % (d, m, y),
                        "%04d-%02d-%02d" % (y, m, d), "%02d/%02d/%04d" % (m, d, y)])
        dates.append(f)
    got_q = one_col(spark, qty, to_whole_number)
    assert got_q == [_whole_number_by_hand(q) for q in qty]
    got_d = one_col(spark, dates, lambda c: parse_date(c, ORDER_DATE_FORMATS))
    assert got_d == [_date_by_hand(x, ORDER_DATE_FORMATS) for x in dates]


def test_price_amounts_agree_with_a_by_hand_statement(spark):
    import random

    rnd = random.Random(5)
    # Made-up dirty price texts: negatives, words, decimals, suffixes, padding.
    prices = [None, "unknown", "n/a", "TBD", "-120", "120.9", "123x", " 45", "--7", "1-2"]
    prices += ["".join(rnd.choice("0123456789.-x ") for _ in range(rnd.randint(1, 6))) for _ in range(400)]

    def by_hand(text):
        if text is None:
            return 0
        whole = _whole_number_by_hand(text.replace("-", ""))
        return 0 if whole is None else whole

    assert one_col(spark, prices, clean_amount) == [by_hand(p) for p in prices]

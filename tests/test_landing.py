import csv
import datetime as dt

from pyspark.sql import functions as F

from ledgerloom.sources.landing import delivery_log, field_count, file_accounting, parse_lines, taken_lines

from tests.conftest import rows_of

HEADER = "order_id,order_placement_date,customer_id,product_id,order_qty"


def test_field_count_matches_python_csv(spark):
    lines = ['a,"b,c",d,,e', 'a,"x""y",,z,w', "1,2,3,4", "1,2,3,4,5,6", '"",b,c,d,e', "a, b ,c,d,e ",
             'T1,"Monday, December 01, 2025",30000001,26417201,"1,5"']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    got = [r[0] for r in df.select(field_count("line")).collect()]
    assert got == [len(next(csv.reader([x]))) for x in lines]


def made_up_landing(spark):
    # Made-up landing lines for the test: a good file, its later re-delivery, a file
    # with a drifted header, an empty line, a malformed line and a quoted comma.
    t1, t2, t3 = dt.datetime(2025, 12, 2), dt.datetime(2025, 12, 5), dt.datetime(2025, 12, 3)
    rows = [
        ("f1.csv", t1, 1, HEADER),
        ("f1.csv", t1, 2, 'T00000000001,"Monday, December 01, 2025",30000001,26417201,47'),
        ("f1.csv", t1, 3, "T00000000002,01/12/2025,30000002,26417201"),
        ("f1.csv", t1, 4, ""),
        ("f1.csv", t1, 5, 'T00000000003,2025/12/01, 30000003 ,26417201,"1,5"'),
        ("f1.csv", t2, 1, HEADER),
        ("f1.csv", t2, 2, "T00000000009,2025/12/01,30000009,26417201,5"),
        ("f2.csv", t3, 1, HEADER + ",promo_code"),
        ("f2.csv", t3, 2, "T00000000004,2025/12/01,30000004,26417201,5,X"),
    ]
    return spark.createDataFrame(rows, "file_name string, file_modified timestamp, line_no int, line string")


def test_delivery_statuses_and_accounting(spark):
    lines = made_up_landing(spark)
    log = delivery_log(lines)
    status = {(r.file_name, r.file_modified.day): (r.status, r.data_lines) for r in log.collect()}
    assert status == {("f1.csv", 2): ("loaded", 3), ("f1.csv", 5): ("skipped_repeat", 1),
                      ("f2.csv", 3): ("refused_header", 1)}
    rows, malformed = parse_lines(taken_lines(lines, log))
    got = rows_of(rows.select("order_id", "order_placement_date", "customer_id", "order_qty"))
    assert got == [("T00000000001", "Monday, December 01, 2025", "30000001", "47"),
                   ("T00000000003", "2025/12/01", " 30000003 ", "1,5")]
    assert rows_of(malformed.select("line_no", "field_count")) == [(3, 4)]
    acct = {r.file_name + r.status: (r.data_lines, r.loaded_rows, r.malformed_lines)
            for r in file_accounting(log, rows, malformed).collect()}
    assert acct == {"f1.csvloaded": (3, 2, 1), "f1.csvskipped_repeat": (1, 0, 0), "f2.csvrefused_header": (1, 0, 0)}


def test_seen_files_are_repeats(spark):
    lines = made_up_landing(spark)
    seen = spark.createDataFrame([("f1.csv",)], "file_name string")
    st = {r.file_name: r.status for r in delivery_log(lines, seen=seen).filter(F.col("file_name") == "f1.csv").collect()}
    assert st == {"f1.csv": "skipped_repeat"}


def test_generated_lines_split_like_python_csv(spark):
    import random

    from ledgerloom.sources.landing import split_fields

    rnd = random.Random(3)

    def field():
        kind = rnd.random()
        if kind < 0.2:
            return ""
        text = "".join(rnd.choice("ab 1,\"") for _ in range(rnd.randint(1, 5)))
        if "," in text or '"' in text:
            return '"' + text.replace('"', '""') + '"'
        return text

    # Made-up CSV lines with quoted commas, doubled quotes, empty fields and 3 to 7 fields.
    lines = [",".join(field() for _ in range(rnd.randint(3, 7))) for _ in range(300)]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    counts = [r[0] for r in df.select(field_count("line")).collect()]
    parsed = [next(csv.reader([x])) for x in lines]
    assert counts == [len(p) for p in parsed]
    cols = ["a", "b", "c", "d", "e"]
    five = [(x, p) for x, p in zip(lines, parsed) if len(p) == 5]
    got = spark.createDataFrame([(x,) for x, _ in five], "line string").select(split_fields("line", cols).alias("r"))
    want = [tuple(v if v != "" else None for v in p) for _, p in five]
    assert [tuple(r.r) for r in got.collect()] == want

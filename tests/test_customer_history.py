"""Customer versions from CSV files made up for the test."""

import os

from ledgerloom.plans.customer_history import keep_history
from ledgerloom.sources.warehouse import Warehouse

from tests.conftest import rows_of

HEADER = "customer_id,customer_name,city"
FILES = [
    ("a.csv", "2025-07-01 00:00:00", f'{HEADER}\n1,"north\nshop",Vallon\n2,old name,Valon\n3,gone,\n1,"north\nshop",Vallon\n'),
    ("b.csv", "2025-08-01 00:00:00", f'{HEADER}\r\n1,North Shop,Vallon\r\n2,"new ""name""",Vallon\r\n\r\n4,x\r\n5,a,b,c\r\nTBC-1,x,Vallon'),
    ("a.csv", "2025-08-02 00:00:00", f"{HEADER}\n1,delivered again,Vallon\n"),
    ("c.csv", "2025-08-03 00:00:00", f"{HEADER},region\n1,drifted,Vallon,west\n"),
    ("d.csv", "2025-09-01 00:00:00", f"{HEADER}\n1,two,Vallon\n1,rows,Vallon\n2,old name,Vallon\n3,Gone,Nowhere\n6,late,Vallon"),
]


def land(folder, files):
    for name, modified, text in files:
        path = f"{folder}/file_name={name}/file_modified={modified.replace(':', '%3A')}"
        os.makedirs(path)
        with open(f"{path}/{name}", "w", newline="") as f:
            f.write(text)


def test_versions_are_the_same_in_one_run_or_several(spark, scratch):
    spellings = spark.createDataFrame([("Valon", "Vallon"), ("Vallon", "Vallon")], "spelling string, city string")
    overrides = spark.createDataFrame([("3", "Vallon")], "customer_id string, city string")

    def shown(history):
        return [(r[0], r[1], r[2], r[3], str(r[4])[5:10], r[5] and str(r[5])[5:10]) for r in rows_of(history)]

    want = [
        (1, 1, "North Shop", "Vallon", "07-01", None),
        (2, 1, "Old Name", "Vallon", "07-01", "08-01"), (2, 2, 'New "name"', "Vallon", "08-01", "09-01"),
        (2, 3, "Old Name", "Vallon", "09-01", None), (3, 1, "Gone", "Vallon", "07-01", None), (6, 1, "Late", "Vallon", "09-01", None),
    ]
    land(f"{scratch}/once", FILES)
    once = Warehouse(spark, f"{scratch}/wh1")
    assert shown(keep_history(once, f"{scratch}/once", spellings, overrides)) == want
    assert {r.malformed.strip() for r in once.read("quarantine", "customer_extract").collect()} == {"4,x", "5,a,b,c"}
    assert [r.customer_code for r in once.read("quarantine", "customers_in_two_versions").collect()] == [1]
    later = Warehouse(spark, f"{scratch}/wh2")
    for i in (1, 4, 5):
        land(f"{scratch}/parts", FILES[{1: 0, 4: 1, 5: 4}[i] : i])
        history = keep_history(later, f"{scratch}/parts", spellings, overrides)
    assert shown(history) == want
    assert shown(keep_history(later, f"{scratch}/parts", spellings, overrides)) == want
